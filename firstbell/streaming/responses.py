"""Streaming jobs that consume ingested responses.

The response selected for a request can change when an earlier attempt arrives late. Both jobs therefore keep a
ledger (a state table of accepted responses, without their bodies) and recompute only the results affected by each
batch's changes to it. A ledger is partitioned by request ID range and by a column derived from its job's lookup key.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from firstbell.concurrency import run_concurrently
from firstbell.operators import feed, populations, responses, returns, staging
from firstbell.operators.joins import lookup_join
from firstbell.operators.responses import (
    ATTEMPT_ORDER,
    KIND_DETAIL,
    KIND_ISSUE_LIST,
    MAX_ATTEMPTS,
    STATUS_OK,
    KIND_PRICES,
)
from firstbell.schemas import OFFERING_KEY, RETURN_COLUMNS
from firstbell.scratch import checkpoint
from firstbell.sources.output import JobOutput
from firstbell.sources.stored_table import StoredTable
from firstbell.streaming.job import StreamingJob
from firstbell.streaming.partitions import (
    get_symbol_bucket,
    get_half_year_partition,
    get_range_partition,
    build_partition_filter,
)


@dataclass(frozen=True)
class LedgerChange:
    """One batch's changes to a ledger: the inserted entries and the entries they supersede."""

    ledger: StoredTable
    added: DataFrame
    displaced: DataFrame

    def touched(self) -> DataFrame:
        return self.added.unionByName(self.displaced)

    def entries(self, predicate: Column) -> DataFrame:
        """Return the ledger entries matching ``predicate``, with this change applied."""
        existing = (
            self.ledger.read(predicate)
            if self.ledger.is_written()
            else self.added.limit(0)
        )
        return existing.join(self.displaced, "payload_id", "left_anti").unionByName(
            self.added.filter(predicate)
        )


def _update_ledger(
    ledger: StoredTable, validated: DataFrame, on_change: Callable[[LedgerChange], None]
) -> None:
    """Upsert a batch's accepted responses (one or more rows each), calling ``on_change`` to update dependent tables.

    The ledger is committed last, which makes replays idempotent. A replay before the commit computes the same change
    and repeats the same upserts; a replay after it finds no change.
    """
    accepted = validated.filter(col("status") == STATUS_OK).drop(
        "status", "body", "fetched_at"
    )
    incoming = accepted.withColumn("request_range", get_range_partition("request_id"))
    if not ledger.is_written():
        change = LedgerChange(ledger, incoming, incoming.limit(0))
    else:
        existing = ledger.read(build_partition_filter(incoming, "request_range")).join(
            incoming, "request_id", "left_semi"
        )
        candidates = incoming.withColumn("is_new", lit(True)).unionByName(
            existing.withColumn("is_new", lit(False))
        )
        sort_key = struct(*ATTEMPT_ORDER, "is_new")
        is_selected = sort_key == F.min(sort_key).over(Window.partitionBy("request_id"))
        changed = checkpoint(
            candidates.withColumn("wins", is_selected)
            .filter(col("wins") == col("is_new"))
            .drop("wins")
        )
        change = LedgerChange(
            ledger,
            *(
                changed.filter(col("is_new") == is_new).drop("is_new")
                for is_new in (True, False)
            ),
        )
    on_change(change)
    ledger.upsert(change.added, removed=change.displaced)


class IssueDetailJoiner(StreamingJob):
    """Joins each recent issue to its selected detail response, regardless of which arrives first.

    The ledger has one row per issue on a list page, and is looked up by symbol.
    """

    name = "pairings"

    def __init__(
        self,
        output: JobOutput,
        first_year: int = staging.FIRST_YEAR,
        max_attempts: int = MAX_ATTEMPTS,
    ):
        self.first_year = first_year
        self.max_attempts = max_attempts
        self.table = output.table(self.name, key=["payload_id", "list_pos"])
        self.ledger = output.table(
            f"{self.name}_ledger", self.table.key, ["symbol_bucket", "request_range"]
        )

    def settings(self) -> dict[str, int]:
        return {"first_year": self.first_year, "max_attempts": self.max_attempts}

    def state(self) -> list[StoredTable]:
        return [self.table, self.ledger]

    def sink(self, payloads: DataFrame) -> DataStreamWriter:
        return payloads.writeStream.foreachBatch(self.apply)

    def apply(self, payloads: DataFrame, batch_id: int) -> None:
        validated = feed.with_parsed_issues(
            responses.validate_responses(payloads, [KIND_ISSUE_LIST], self.max_attempts)
        )
        symbol = when(col("kind") == KIND_ISSUE_LIST, col("issue.symbol")).otherwise(
            col("symbol")
        )
        entries = validated.withColumn("issue", explode_outer("issues")).select(
            *("payload_id", "request_id", "attempt", "kind", "series", "status"),
            *(
                "issue.list_pos",
                "issue.security_type",
                "issue.start_date",
                symbol.alias("symbol"),
            ),
        )
        _update_ledger(
            self.ledger,
            checkpoint(
                entries.withColumn("symbol_bucket", get_symbol_bucket("symbol"))
            ),
            self._pair,
        )

    def _pair(self, change: LedgerChange) -> None:
        """Recompute the join for every symbol that appears on a new page or whose details changed."""
        changed_symbols = change.touched().select("symbol", "symbol_bucket").distinct()
        bucket_entries = change.entries(
            build_partition_filter(changed_symbols, "symbol_bucket")
        )
        entries = lookup_join(
            bucket_entries,
            changed_symbols.select("symbol"),
            ["symbol"],
            "left_semi",
            match_nulls=True,
        )
        issues = staging.filter_opened_since(entries.drop("series"), self.first_year)
        joined = staging.with_selected_detail(
            issues, entries.filter(col("kind") == KIND_DETAIL)
        )
        updates = joined.select(
            *self.table.key, "symbol", "series", "detail_payload_id"
        )
        self.table.upsert(
            updates,
            removed=staging.filter_opened_since(change.displaced, self.first_year),
        )


class ResumableEnrichment(StreamingJob):
    """Backfills the return columns of a stored offerings table from price responses.

    The job updates only *open* rows: those that are pending or still hold values written by this job. Each fill is
    logged with the row's original returns, and new returns are applied on top of those. A superseded response is
    therefore fully rolled back, while rows completed by another job are never modified.

    The open rows are reselected on every run and whenever another job has written to the table. They are
    materialized, partitioned by listing period, so that batches do not have to scan the table.
    """

    # Join key for logged fills. An offering whose date or price has changed since it was filled no longer matches.
    MATCH = (*OFFERING_KEY, "security_type", "listing_date", "issue_price")

    name = "enrichment"

    def __init__(self, output: JobOutput, offerings: StoredTable):
        self.table = offerings
        self.open_rows = output.table(f"{self.name}_open", partition_by=["period"])
        self.fills = output.table(f"{self.name}_fills", OFFERING_KEY)
        self.ledger = output.table(
            f"{self.name}_ledger", ["payload_id"], ["period", "request_range"]
        )
        self.unusable = output.quarantine("price_responses", key=["payload_id"])
        self._known_version: int | None = None

    def state(self) -> list[StoredTable]:
        return [self.open_rows, self.fills, self.ledger, self.unusable]

    def prepare(self) -> None:
        """Refresh the open rows and backfill any that match responses already in the ledger."""
        version = self.table.version()
        df = self.table.read().withColumn("stored", struct(*RETURN_COLUMNS))
        if version == self._known_version:
            return
        if self.fills.is_written():
            joined = lookup_join(df, self.fills.read(), self.MATCH, match_nulls=True)
            # A fill logged against the current version was interrupted before it was committed to the table.
            is_own_fill = (col("stored") == col("written")) | (
                col("table_version") == version
            )
            original_returns = {
                name: when(is_own_fill, col("before")[name]).otherwise(col(name))
                for name in RETURN_COLUMNS
            }
            df = joined.withColumns(original_returns).select(*df.columns)
        open_rows = self.open_rows.replace(
            populations.pending(df).withColumn(
                "period", get_half_year_partition("listing_date")
            )
        )
        self._known_version = version
        if self.ledger.is_written():
            self._write(
                self._filled(open_rows, self.ledger.read()).filter(
                    col("written") != col("stored")
                )
            )

    def sink(self, payloads: DataFrame) -> DataStreamWriter:
        return payloads.writeStream.foreachBatch(self.apply)

    def apply(self, payloads: DataFrame, batch_id: int) -> None:
        self.prepare()
        validated = returns.with_response_closes(
            responses.validate_responses(payloads, with_bodies=[KIND_PRICES])
        )
        parsed = checkpoint(
            validated.withColumn("body", when(col("closes").isNull(), col("body")))
        )
        rejected = parsed.filter(
            (col("kind") == KIND_PRICES) & col("closes").isNull()
        ).drop("closes")
        entries = parsed.withColumn(
            "period",
            when(col("closes").isNotNull(), get_half_year_partition("from_date")),
        )
        run_concurrently(
            payloads.sparkSession,
            [
                lambda: self.unusable.upsert(
                    rejected.replace(STATUS_OK, "no_dated_records", "status")
                ),
                lambda: _update_ledger(self.ledger, entries, self._fill_again),
            ],
        )

    def _fill_again(self, change: LedgerChange) -> None:
        """Recompute returns for every symbol and listing date with an added or superseded response."""
        changed = change.touched().filter(col("closes").isNotNull())
        period_filter = build_partition_filter(changed, "period")
        changed_keys = changed.select("symbol", "from_date").distinct()
        price_responses = lookup_join(
            change.entries(period_filter),
            changed_keys,
            ["symbol", "from_date"],
            "left_semi",
        )
        listing_keys = changed_keys.withColumnRenamed("from_date", "listing_date")
        affected_rows = lookup_join(
            self.open_rows.read(period_filter),
            listing_keys,
            ["symbol", "listing_date"],
            "left_semi",
        )
        self._write(self._filled(affected_rows, price_responses))

    @staticmethod
    def _filled(open_rows: DataFrame, price_responses: DataFrame) -> DataFrame:
        joined = returns.lookup_returns_in_responses(
            open_rows.withColumn("before", struct(*RETURN_COLUMNS)), price_responses
        )
        return returns.fill_returns(joined).withColumn(
            "written", struct(*RETURN_COLUMNS)
        )

    def _write(self, updates: DataFrame) -> None:
        """Log the fills before upserting them (write-ahead), so the job can always identify its own writes."""
        updates = checkpoint(updates)
        version = lit(self.table.version()).cast("bigint")
        self.fills.upsert(
            updates.select(
                *self.MATCH, "before", "written", version.alias("table_version")
            )
        )
        self.table.upsert(updates.drop("before", "written", "stored", "period"))
        self._known_version = self.table.version()
