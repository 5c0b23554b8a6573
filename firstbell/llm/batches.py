"""Run vectorised Python on executors over size-bounded slices, regardless of the session's Arrow settings."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firstbell.llm.words import slice_by_weight
from firstbell.scratch import get_checkpoint_dir

# Sized so that the arrays built from one slice fit in the CPU cache.
SLICE_BYTES = 1 << 19

Columns = Mapping[str, pa.Array | np.ndarray | list]

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library's source to the executors once per application, so they do not need it installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        staging_dir = get_checkpoint_dir(spark).unused_child("firstbell-code")
        zip_path = staging_dir / f"{staging_dir.name}.zip"
        zip_path.write_bytes(buffer.getvalue())
        sc.addPyFile(zip_path.path)
        _shipped_app_ids.add(sc.applicationId)


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of ``texts`` totalling at most ``slice_bytes``. An oversized text gets its own slice."""
    return slice_by_weight(pc.binary_length(texts).fill_null(0).to_numpy(), slice_bytes)


def with_text_columns(
    df: DataFrame, func: Callable[..., Columns], schema: str, *input_cols: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to slices of ``input_cols`` (``text`` by default).

    Only the input columns are sent to Python. The first must be the text column, which determines the slice sizes.
    """
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_slices(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[row_slice] for column in columns))
            for row_slice in iter_text_slices(columns[0])
        )
        return pa.concat_arrays(
            [
                pa.record_batch(dict(result), arrow_schema).to_struct_array()
                for result in results
            ]
        )

    result_struct = arrow_udf(process_slices, spark_schema)(*(input_cols or ["text"]))
    replaced_cols = [
        df[name] for name in df.columns if name.lower() in spark_schema.names
    ]
    # The generator blocks predicate pushdown, so filtering on the result does not evaluate the UDF twice.
    return df.select("*", inline(array(result_struct))).drop(*replaced_cols)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch. It may yield any number of output batches, each as a mapping of columns."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in func(batch):
                yield pa.record_batch(dict(columns), arrow_schema)

    return df.mapInArrow(process_batches, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices of rows, sized by their ``text`` column, and return the rows it produces."""
    return map_batches(
        df,
        lambda batch: (
            func(batch[row_slice])
            for row_slice in iter_text_slices(batch["text"], slice_bytes)
        ),
        schema,
    )
