"""Streaming aggregations. State is kept in Spark's state store, and each batch upserts only the changed groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    expr,
    shiftright,
    to_date,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from firstbell.operators import bids, gains, populations, responses
from firstbell.sources.output import JobOutput
from firstbell.sources.stored_table import StoredTable
from firstbell.streaming.job import StreamingJob


def _upsert_changed_groups(agg_df: DataFrame, table: StoredTable) -> DataStreamWriter:
    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df)

    return agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch)


class YearlySummary(StreamingJob):
    """Computes the count, mean gain, hit rate and best and worst gain per year from a stream of offerings."""

    name = "yearly_figures"

    def __init__(self, output: JobOutput):
        self.table = output.table(self.name, key=["ipo_year"])

    def sink(self, offerings: DataFrame) -> DataStreamWriter:
        metrics = ("listed_count", "mean_gain", "hit_rate", "best_gain", "worst_gain")
        return _upsert_changed_groups(
            gains.yearly_summary(populations.filter_listed(offerings), *metrics),
            self.table,
        )


class BidBook(StreamingJob):
    """Aggregates demand per symbol and investor class from a stream of raw bids."""

    name = "bid_book"

    def __init__(self, output: JobOutput):
        self.table = output.table(self.name, key=["symbol", "investor_class"])

    def sink(self, bids_raw: DataFrame) -> DataStreamWriter:
        return _upsert_changed_groups(
            bids.build_bid_book(bids.clean_bids(bids_raw)), self.table
        )


class PayloadHealth(StreamingJob):
    """Counts successful and failed responses per day from a stream of payloads.

    Duplicates can arrive at any time, so every ID must be kept in state. IDs are stored in a bitmap of 64-bit
    words: a duplicate sets the same bit again, duplicates are merged before the shuffle, and the state is up to
    64 times smaller than with ``dropDuplicates``.
    """

    GROUP = ("fetch_date", "kind", "status")

    name = "payload_health"

    def __init__(self, output: JobOutput):
        self.table = output.table(self.name, key=[*self.GROUP, "id_word"])

    def sink(self, payloads: DataFrame) -> DataStreamWriter:
        keyed_df = responses.with_status(payloads).withColumns(
            {
                "fetch_date": to_date("fetched_at"),
                "id_word": shiftright("payload_id", 6),
            }
        )
        id_bitmask = expr("shiftleft(1L, int(payload_id & 63))")
        bitmap_counts = keyed_df.groupBy(*self.table.key).agg(
            bit_count(bit_or(id_bitmask)).alias("response_count"),
            bit_count(bit_or(when(col("attempt") > 1, id_bitmask).otherwise(0))).alias(
                "retry_count"
            ),
        )
        return _upsert_changed_groups(bitmap_counts, self.table)

    def result(self) -> DataFrame:
        sum_exprs = (
            F.sum(name).alias(name) for name in ("response_count", "retry_count")
        )
        return self.table.read().groupBy(*self.GROUP).agg(*sum_exprs)
