"""Streaming jobs that consume daily closing prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_sub,
    explode,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from firstbell.concurrency import run_concurrently
from firstbell.functions.numbers import is_not_null_or_nan
from firstbell.operators import populations
from firstbell.operators.joins import lookup_join
from firstbell.operators.price_windows import (
    WINDOW_DAYS,
    merge_first_records,
    with_window_aggregates,
)
from firstbell.operators.returns import LISTING_RETURN_COLUMNS, with_listing_returns
from firstbell.schemas import OFFERING_KEY
from firstbell.sources.output import JobOutput
from firstbell.sources.stored_table import StoredTable
from firstbell.streaming.job import StreamingJob
from firstbell.streaming.partitions import (
    get_month_partition,
    get_half_year_partition,
    build_partition_filter,
)


class LatestCloses(StreamingJob):
    """Deduplicates closes by symbol, series and trading day, keeping the last non-missing close to arrive.

    The only state is the stored table, partitioned by month. Each batch is compared with the partitions it has
    rows for, and only new or corrected rows are written.
    """

    KEY = ("symbol", "series", "trade_date")

    name = "closes"

    def __init__(self, output: JobOutput):
        self.table = output.table(self.name, key=self.KEY, partition_by=["month"])
        self.rejected = output.quarantine("prices", key=["price_seq"])

    def state(self) -> list[StoredTable]:
        return [self.table, self.rejected]

    def sink(self, prices: DataFrame) -> DataStreamWriter:
        return prices.writeStream.foreachBatch(self.apply)

    def apply(self, prices: DataFrame, batch_id: int) -> None:
        has_key = (
            col("symbol").isNotNull()
            & col("series").isNotNull()
            & col("trade_date").isNotNull()
        )
        run_concurrently(
            prices.sparkSession,
            [
                lambda: self.rejected.upsert(prices.filter(~has_key)),
                lambda: self.table.upsert(self._news(prices.filter(has_key))),
            ],
        )

    def _news(self, prices: DataFrame) -> DataFrame:
        valid_price_seq = when(is_not_null_or_nan(col("close_price")), col("price_seq"))
        latest = prices.groupBy(*self.KEY).agg(
            max_by("close_price", valid_price_seq).alias("close_price"),
            F.max(valid_price_seq).alias("price_seq"),
            get_month_partition("trade_date").alias("month"),
        )
        if not self.table.is_written():
            return latest
        existing = self.table.read(
            build_partition_filter(
                prices.select(get_month_partition("trade_date").alias("month")), "month"
            )
        )
        joined = latest.join(
            existing.select(*self.KEY, struct("price_seq").alias("stored")),
            list(self.KEY),
            "left",
        )
        # Struct comparison orders nulls first, so any valid close replaces a missing one.
        return joined.filter(
            col("stored").isNull() | (struct("price_seq") > col("stored"))
        ).drop("stored")

    def result(self) -> DataFrame:
        return self.table.read().drop("month")


class ListingReturns(StreamingJob):
    """Computes returns for the offerings that were pending on the job's first run, partitioned by listing period.

    Each stored row also holds the first five records of its price window and two counts. These partial aggregates
    merge exactly with those of a new batch, so history is never rescanned and the row size is bounded.
    """

    COUNTS = ("wanted_count", "fallback_count")

    name = "listing_returns"

    def __init__(
        self, output: JobOutput, offerings: DataFrame, window_days: int = WINDOW_DAYS
    ):
        self.offerings = offerings
        self.window_days = window_days
        self.table = output.table(self.name, OFFERING_KEY, ["period"])
        self.pending = output.table(f"{self.name}_pending", partition_by=["period"])

    def settings(self) -> dict[str, int]:
        return {"window_days": self.window_days}

    def state(self) -> list[StoredTable]:
        return [self.table, self.pending]

    def prepare(self) -> None:
        if not self.pending.is_written():
            required_cols = (
                *OFFERING_KEY,
                "security_type",
                "listing_date",
                "issue_price",
            )
            period = get_half_year_partition("listing_date").alias("period")
            self.pending.replace(
                populations.pending(self.offerings).select(*required_cols, period)
            )

    def sink(self, prices: DataFrame) -> DataStreamWriter:
        return prices.writeStream.foreachBatch(self.apply)

    def apply(self, prices: DataFrame, batch_id: int) -> None:
        self.prepare()
        # Looking back in 28-day steps covers every partition a window could start in, whatever its length.
        lookback_days = [*range(0, self.window_days, 28), self.window_days]
        listing_periods = array(
            *(
                get_half_year_partition(date_sub("trade_date", days))
                for days in lookback_days
            )
        )
        period_filter = build_partition_filter(
            prices.select(explode(listing_periods).alias("period")), "period"
        )
        batch_aggregates = with_window_aggregates(
            self.pending.read(period_filter), prices, self.window_days
        )
        updates = batch_aggregates.withColumn("batch_id", lit(batch_id).cast("long"))
        if self.table.is_written():
            updates = self._added_to(self.table.read(period_filter), updates)
        self.table.upsert(with_listing_returns(updates))

    def _added_to(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        """Merge batch and stored aggregates, skipping rows that already include this batch so replays are idempotent."""
        existing = existing.select(
            *OFFERING_KEY, struct("records", *self.COUNTS, "batch_id").alias("stored")
        )
        needs_update = col("stored").isNull() | (
            col("stored.batch_id") < col("batch_id")
        )
        merged_counts = {
            name: col(name) + coalesce(col("stored")[name], lit(0))
            for name in self.COUNTS
        }
        merged_records = merge_first_records(col("records"), col("stored.records"))
        # Force a sort-merge join: Spark chooses to broadcast by file size, but the state is many times larger in memory.
        joined = lookup_join(
            updates, existing.hint("merge"), OFFERING_KEY, match_nulls=True
        )
        return (
            joined.filter(needs_update)
            .withColumns({"records": merged_records, **merged_counts})
            .drop("stored")
        )

    def result(self) -> DataFrame:
        return self.table.read().select(*LISTING_RETURN_COLUMNS)
