"""Streaming model inference for incoming offerings."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from firstbell.ml.features import with_features
from firstbell.ml.onnx_scoring import score_with_onnx
from firstbell.operators.populations import is_labelled
from firstbell.schemas import OFFERING_KEY
from firstbell.sources.output import JobOutput
from firstbell.streaming.job import StreamingJob


class OfferingScorer(StreamingJob):
    """Scores unlabelled offerings (those with no first-day gain yet) with an exported ONNX model.

    Each batch appends its scores without reading the table. Scores are keyed, so replays create no duplicates.
    """

    name = "scores"

    def __init__(self, output: JobOutput, model: bytes):
        self.table = output.table(self.name, OFFERING_KEY)
        self.model = model

    def sink(self, offerings: DataFrame) -> DataStreamWriter:
        scored = score_with_onnx(
            with_features(offerings.filter(~is_labelled())), self.model
        )
        return scored.select(
            *OFFERING_KEY, "prediction", "p_gain", "confidence"
        ).writeStream.foreachBatch(self.apply)

    def apply(self, predictions: DataFrame, batch_id: int) -> None:
        self.table.upsert(predictions)

    def result(self) -> DataFrame:
        return self.table.read().drop("start_date")
