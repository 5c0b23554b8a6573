"""Assemble records from CSV files of any size, using lines read in parallel by many tasks.

Whether a line ends a record depends on whether it starts inside a quoted field, which a task reading from the middle
of a file cannot know. Each file split (the ``piece`` column) is therefore scanned for both initial quote states.
Composing the splits' state transitions, one row per split, then resolves each split's actual initial state.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    shiftleft,
    sort_array,
    struct,
    when,
)

from firstbell.files import HadoopPath
from firstbell.functions.csv_text import ends_in_quotes
from firstbell.operators.joins import join_group_stats
from firstbell.scratch import checkpoint

_SPLIT_KEY = ("file_id", "piece")
_INITIAL_QUOTE_STATES = {"outside": False, "inside": True}

_OPEN_COST_CONFIG_KEY = "spark.sql.files.openCostInBytes"
# With Spark's default 128 MB partition size, this caps a task at about a thousand files.
_OPEN_COST = "128k"


def stage_and_read_lines(files: DataFrame, staging_dir: HadoopPath) -> DataFrame:
    """Write each ``csv_text`` to its own file in a new directory, and return the lines of those files.

    Spark's output file names contain the partition ID and the file's index within that partition. These are also the
    components of ``monotonically_increasing_id``, so each file can be joined back to its source row.
    """
    texts = files.select("file_id", "csv_text")
    parallelism = staging_dir.spark.sparkContext.defaultParallelism
    # Creating files is slow regardless of their size, so repartition an input with few partitions first.
    if texts.rdd.getNumPartitions() < parallelism:
        texts = texts.repartition(parallelism, "file_id")
    numbered = checkpoint(texts.withColumn("file_no", monotonically_increasing_id()))
    numbered.select("csv_text").write.option("maxRecordsPerFile", 1).text(
        staging_dir.path
    )

    partition_id, file_index = (
        regexp_extract("file_id", r"/part-(\d+)-[^/]*-c(\d+)\.txt$", n).cast("bigint")
        for n in (1, 2)
    )
    lines = (
        read_lines(staging_dir)
        .withColumn("file_no", shiftleft(partition_id, 33) + file_index)
        .drop("file_id")
    )
    return join_group_stats(
        lines, numbered.select("file_no", "file_id"), ["file_no"]
    ).drop("file_no")


def read_lines(source: HadoopPath) -> DataFrame:
    """Read each ``line`` of a directory or glob with its path (``file_id``), split offset (``piece``) and order (``place``)."""
    return source.spark.read.text(source.path, lineSep="\n").select(
        col("_metadata.file_path").alias("file_id"),
        col("_metadata.file_block_start").alias("piece"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("line"),
    )


def assemble_records(lines: DataFrame) -> DataFrame:
    """Group lines into ``record`` strings with a 0-based ``record_no`` per file, skipping blank lines between records."""
    with _override_file_open_cost(lines.sparkSession):
        line_states = checkpoint(_with_quote_state(lines))
    resolved = join_group_stats(
        line_states, _resolve_split_start_states(line_states), _SPLIT_KEY
    )
    actual_state = when(col("starts_inside"), col("inside")).otherwise(col("outside"))
    ends_record = ~actual_state["in_quotes"]
    numbered = resolved.filter(~ends_record | ~_is_blank()).select(
        "file_id",
        (
            col("records_before") + actual_state["records"] - ends_record.cast("int")
        ).alias("record_no"),
        "piece",
        "place",
        when(ends_record, regexp_replace("line", r"\r\z", ""))
        .otherwise(col("line"))
        .alias("line"),
    )
    sorted_lines = sort_array(collect_list(struct("piece", "place", "line")))
    return numbered.groupBy("file_id", "record_no").agg(
        array_join(sorted_lines["line"], "\n").alias("record")
    )


@contextmanager
def _override_file_open_cost(spark: SparkSession) -> Iterator[None]:
    """Temporarily lower the file open cost to pack more small files per task, unless the session sets it explicitly.

    The byte limit per task is unchanged. By default Spark adds 4 MB to each file's size, so with files of a few KB
    the task startup overhead exceeds the processing time.
    """
    uses_default = spark.conf.get(_OPEN_COST_CONFIG_KEY, None) is None
    if uses_default:
        spark.conf.set(_OPEN_COST_CONFIG_KEY, _OPEN_COST)
    try:
        yield
    finally:
        if uses_default:
            spark.conf.unset(_OPEN_COST_CONFIG_KEY)


def _is_blank() -> Column:
    return col("line").isin("", "\r")


def _with_quote_state(lines: DataFrame) -> DataFrame:
    """For each initial state of a split, add whether each line ends ``in_quotes`` and a running count of completed ``records``."""
    running_window = (
        Window.partitionBy(*_SPLIT_KEY)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    transitions = lines.withColumns(
        {
            name: ends_in_quotes(col("line"), inside)
            for name, inside in _INITIAL_QUOTE_STATES.items()
        }
    )

    def build_state_struct(initial_state: str) -> Column:
        record_count = count_if(~col(initial_state) & ~_is_blank()).over(running_window)
        return struct(
            col(initial_state).alias("in_quotes"), record_count.alias("records")
        )

    return _compose_state_transitions(transitions, running_window).withColumns(
        {name: build_state_struct(name) for name in _INITIAL_QUOTE_STATES}
    )


def _resolve_split_start_states(line_states: DataFrame) -> DataFrame:
    """Return whether each split ``starts_inside`` a quoted field, and the number of ``records_before`` it."""
    transitions = line_states.groupBy(*_SPLIT_KEY).agg(
        *(
            max_by(f"{name}.in_quotes", "place").alias(name)
            for name in _INITIAL_QUOTE_STATES
        ),
        *(
            F.max(f"{name}.records").alias(f"records_{name}")
            for name in _INITIAL_QUOTE_STATES
        ),
    )
    file_window = Window.partitionBy("file_id").orderBy("piece")
    composed = _compose_state_transitions(transitions, file_window).withColumn(
        "starts_inside", lag("outside", 1, False).over(file_window)
    )
    record_count = when(col("starts_inside"), col("records_inside")).otherwise(
        col("records_outside")
    )
    return composed.select(
        *_SPLIT_KEY,
        "starts_inside",
        (F.sum(record_count).over(file_window) - record_count).alias("records_before"),
    )


def _compose_state_transitions(
    transitions: DataFrame, running_window: WindowSpec
) -> DataFrame:
    """Replace each row's end states for the ``outside`` and ``inside`` initial states with the cumulative end states.

    A transition preserves the quote state, flips it, or resets it to a constant. The cumulative state is therefore
    the last reset value (or the initial state if there was no reset), XORed with the parity of the flips since then.
    """
    outside = col("outside")
    inside = col("inside")
    flipped = col("flipped")
    with_parity = transitions.withColumn(
        "flipped", count_if(outside & ~inside).over(running_window) % 2 == 1
    )
    last_reset = last(
        when(outside == inside, outside != flipped), ignorenulls=True
    ).over(running_window)
    end_states = {
        name: coalesce(last_reset, lit(initial_state)) != flipped
        for name, initial_state in _INITIAL_QUOTE_STATES.items()
    }
    return with_parity.withColumns(end_states).drop("flipped")
