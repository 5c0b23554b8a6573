"""Run streaming jobs incrementally over input tables."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from firstbell.files import HadoopPath
from firstbell.functions.numbers import bucketize
from firstbell.schemas import INPUT_SCHEMAS
from firstbell.sources.bookmark import Bookmark
from firstbell.sources.output import JobOutput
from firstbell.sources.stored_table import StoredTable
from firstbell.sources.tables import conform_to_schema, get_file_signatures, read_table
from firstbell.streaming.job import StreamingJob

# Minimum batch count and maximum batch size when splitting a backlog. A failure loses at most one batch of work.
MIN_BATCHES = 3
MAX_BATCH_BYTES = 256 * 1024**3

# With the default maxFileAge, Spark silently skips files with a timestamp over a week older than the newest file.
_UNLIMITED_FILE_AGE = "36500d"


def run_incremental(
    job: StreamingJob, data_dir: str, table_name: str, output: JobOutput
) -> DataFrame:
    """Stream the unprocessed part of an input table through the job and return the job's result.

    Directories and stored tables are streamed in place. A micro-batch cannot be smaller than one file, so a
    single-file table is split and replayed in several batches instead. Files added to a directory later are picked up
    by the next call. A stream cannot retract rows, so any other change to the table, or a change to the job's
    settings, triggers a full reprocess.
    """
    input_df = read_table(output.spark, data_dir, table_name)
    folder = HadoopPath(output.spark, data_dir)
    parquet_path = folder / f"{table_name}.parquet"
    stored_table = StoredTable(folder / table_name)
    schema = INPUT_SCHEMAS[table_name]
    signatures = get_file_signatures(output.spark, data_dir, table_name)
    work_dir = _resolve_work_dir(
        job, output, signatures, may_grow=parquet_path.is_folder()
    )
    job.prepare()
    if parquet_path.is_folder():
        process_available_data(
            job, file_stream(parquet_path, schema), work_dir / "progress"
        )
    elif not parquet_path.exists() and stored_table.data_folders():
        process_available_data(
            job,
            conform_to_schema(stored_table.read_in_place(file_stream), schema),
            work_dir / "progress",
        )
    else:
        replay_table(job, input_df, work_dir)
    for state_table in job.state():
        state_table.discard_superseded()
    return job.result()


def _resolve_work_dir(
    job: StreamingJob, output: JobOutput, signatures: DataFrame, may_grow: bool
) -> HadoopPath:
    """Return the last run's work directory, or reset the state and return a new one if files or settings changed.

    If ``may_grow`` is set, newly added files do not count as a change.
    """
    job_dir = output.folder / "streams" / job.name
    bookmark = Bookmark(job_dir / "current")
    seen_files = StoredTable(job_dir / "seen_files")
    last_run = bookmark.read()
    run_name = last_run.pop("name", None)
    if run_name:
        previous = seen_files.read()
        changed = (
            previous.subtract(signatures)
            if may_grow
            else previous.subtract(signatures).union(signatures.subtract(previous))
        )
        if last_run != job.settings() or not changed.isEmpty():
            run_name = None
            bookmark.write({})
    seen_files.replace(signatures)
    if not run_name:
        for table in job.state():
            table.retire()
        run_name = f"pass-{uuid.uuid4().hex[:12]}"
        bookmark.write({"name": run_name, **job.settings()})
    return job_dir / run_name


def file_stream(
    inbox: HadoopPath, schema: StructType, min_batches: int = MIN_BATCHES
) -> DataFrame:
    """Read the Parquet files in a directory as a streaming DataFrame."""
    batch_bytes = min(MAX_BATCH_BYTES, inbox.size() // min_batches + 1)
    reader = inbox.spark.readStream.schema(schema).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_UNLIMITED_FILE_AGE
    )
    return reader.parquet(inbox.path).select(*schema.names)


def process_available_data(
    job: StreamingJob, stream: DataFrame, checkpoint_dir: HadoopPath
) -> None:
    """Process all data that has arrived since the job's last run, then stop.

    ``checkpoint_dir`` must stay consistent with the job's tables: keep or delete them together.
    """
    job.sink(stream).option("checkpointLocation", checkpoint_dir.path).trigger(
        availableNow=True
    ).start().awaitTermination()


def replay_table(
    job: StreamingJob,
    df: DataFrame,
    work_dir: HadoopPath,
    num_batches: int = MIN_BATCHES,
) -> None:
    """Replay rows through a job unchanged, in batches ordered by the first column (the arrival sequence number).

    The query stops after each batch and restarts from its checkpoint for the next. Calling this again with the same
    data and directory resumes the replay where it left off.
    """
    staging_dir = work_dir / "deliveries"
    inbox = work_dir / "inbox"
    if not staging_dir.exists():
        _write_replay_batches(
            df, work_dir.unused_child("packing"), num_batches
        ).publish_as(staging_dir)
    for batch_number in range(1, num_batches + 1):
        staged_path, inbox_path = (
            folder / f"delivery={batch_number}" for folder in (staging_dir, inbox)
        )
        if staged_path.exists():
            staged_path.publish_as(inbox_path)
        elif not inbox_path.exists():
            df.limit(0).write.parquet(inbox_path.path)
        process_available_data(
            job, file_stream(inbox, df.schema, min_batches=1), work_dir / "progress"
        )


def _write_replay_batches(
    df: DataFrame, target_dir: HadoopPath, num_batches: int
) -> HadoopPath:
    sequence_col = df.columns[0]
    boundaries = df.approxQuantile(
        sequence_col, [i / num_batches for i in range(1, num_batches)], 0.01
    )
    batched_df = df.withColumn(
        "delivery", bucketize(col(sequence_col), boundaries, cut_goes_below=True)
    )
    batched_df.write.partitionBy("delivery").parquet(target_dir.path)
    return target_dir
