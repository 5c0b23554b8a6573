"""Scoring with an exported ONNX classifier that includes its own imputation and scaling."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, octet_length, pandas_udf, struct, when

from firstbell.ml.features import FEATURES

# Every executor holds a full copy of the model per Python worker.
MAX_MODEL_BYTES = 512 * 1024 * 1024


def load_latest_model(
    model_files: DataFrame, max_bytes: int = MAX_MODEL_BYTES
) -> bytes:
    """Return the model file with the highest ``model_id``, checking its size before collecting it to the driver."""
    size = octet_length("model_bytes")
    candidates = model_files.select(
        "model_id", size, when(size <= max_bytes, col("model_bytes"))
    )
    latest_row = candidates.orderBy(desc("model_id")).first()
    if latest_row is None:
        raise ValueError("there is no model file to score with")
    model_id, byte_count, content = latest_row
    if content is None:
        raise ValueError(
            f"model {model_id} has {byte_count} bytes, more than the {max_bytes} that may be broadcast"
        )
    return bytes(content)


def score_with_onnx(df: DataFrame, model: bytes) -> DataFrame:
    """Add ``prediction``, ``p_gain`` and ``confidence`` to a batch or streaming DataFrame with the feature columns.

    Only the nine features are sent to Python, in Arrow batches. Each task loads the model once and runs it on one
    thread, since Spark already runs a task per core. Inputs are bound by position, as exporters rewrite names.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    @pandas_udf("prediction int, p_gain double, confidence double")
    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(
            broadcast_model.value, options, providers=["CPUExecutionProvider"]
        )
        input_names = [spec.name for spec in session.get_inputs()]
        for features in batches:
            columns = (features[[name]].to_numpy(dtype=np.float32) for name in FEATURES)
            labels, class_probs = session.run(
                None, dict(zip(input_names, columns, strict=True))
            )
            p_loss, p_gain = (
                np.array([(probs[0], probs[1]) for probs in class_probs])
                .reshape(-1, 2)
                .T
            )
            confidence = 100 * np.where(labels == 1, p_gain, p_loss)
            yield pd.DataFrame(
                {
                    "prediction": labels.astype(np.int32),
                    "p_gain": p_gain,
                    "confidence": confidence,
                }
            )

    return df.withColumn("_scores", predict(struct(*FEATURES))).select(
        *df.columns, "_scores.*"
    )
