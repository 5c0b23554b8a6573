"""Multi-stage pipelines that turn raw input into the offerings table or published metrics."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from firstbell.concurrency import run_concurrently
from firstbell.operators import (
    gains,
    issues,
    merging,
    populations,
    responses,
    returns,
    staging,
)
from firstbell.operators.joins import materialize
from firstbell.operators.price_windows import WINDOW_DAYS
from firstbell.operators.quantiles import median_of, aggregate_with_quantiles
from firstbell.operators.responses import (
    KIND_DETAIL,
    KIND_ISSUE_LIST,
    MAX_ATTEMPTS,
    KIND_PRICES,
)
from firstbell.operators.rows import nans_to_nulls
from firstbell.operators.staging import FIRST_YEAR
from firstbell.plans import analysis, steps
from firstbell.schemas import OFFERING_KEY, OFFERINGS_SCHEMA
from firstbell.scratch import checkpoint
from firstbell.sources.bookmark import Bookmark
from firstbell.sources.output import JobOutput
from firstbell.sources.tables import (
    compute_table_fingerprint,
    read_table,
    get_or_create_offerings_table,
)

log = logging.getLogger(__name__)


def staged_to_yearly_summary(
    spark: SparkSession, data_dir: str, *, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Summarize listings by year directly from the staged issues and the price history."""
    equity_df = issues.clean_issues(
        read_table(spark, data_dir, "issues_raw").filter(populations.is_equity())
    )
    typed_df = checkpoint(
        equity_df.select(
            "symbol", "security_type", "ipo_year", "listing_date", "issue_price"
        )
    )
    enriched_df = returns.with_day_gain(
        typed_df, read_table(spark, data_dir, "prices"), window_days
    )
    listed_df = enriched_df.select("ipo_year", "day_gain").filter(
        col("day_gain").isNotNull()
    )
    return gains.yearly_summary(checkpoint(listed_df))


@dataclass(frozen=True)
class _Crawl:
    """Raw crawl responses and their ingestion settings."""

    payloads: DataFrame
    first_year: int
    max_attempts: int

    def triaged(self) -> DataFrame:
        return responses.validate_responses(
            self.payloads,
            [KIND_ISSUE_LIST, KIND_DETAIL, KIND_PRICES],
            self.max_attempts,
        )


def _validate(output: JobOutput, crawl: _Crawl) -> DataFrame:
    # Sort within partitions so that downstream filters on kind can skip most of each file.
    validated_df = output.store(
        "responses", crawl.triaged().sortWithinPartitions("kind", "status")
    )
    output.report(
        "failed_responses", responses.filter_failed(validated_df).drop("body")
    )
    return validated_df


def _ingest(output: JobOutput, crawl: _Crawl) -> DataFrame:
    validated_df = output.table("responses").read()
    issue_matches = staging.match_issues_to_details(validated_df, crawl.first_year)
    staged_issues, *_ = run_concurrently(
        output.spark,
        [
            lambda: output.store(
                "issues_raw", staging.build_staged_issues(issue_matches, validated_df)
            ),
            lambda: output.store(
                "bids_raw",
                staging.assign_bid_sequence(
                    staging.build_staged_bids(issue_matches, validated_df)
                ),
            ),
            lambda: output.report(
                "unresolved_issues",
                staging.get_unresolved_issues(issue_matches, crawl.payloads),
            ),
        ],
    )
    return staged_issues


def _merge(output: JobOutput, crawl: _Crawl) -> DataFrame:
    merged_df = merging.merge_offerings(
        output.table("issues_raw").read(), output.table("bids_raw").read()
    )
    return output.store("offerings", merged_df)


def _enrich(output: JobOutput, crawl: _Crawl) -> DataFrame:
    table = output.table("offerings", OFFERING_KEY)
    table.add_columns(OFFERINGS_SCHEMA)
    steps.backfill_returns_from_responses(
        output, table, output.table("responses").read()
    )
    return table.read()


def _summarize(output: JobOutput, crawl: _Crawl) -> DataFrame:
    listed_df = populations.filter_known_year(
        populations.filter_listed(output.table("offerings").read())
    )
    aggregates = {
        **gains.build_gain_aggregates(),
        "median_total_subscription": median_of("total_subscription"),
    }
    projected_df = checkpoint(
        listed_df.select("ipo_year", "day_gain", "total_subscription")
    )
    return output.store(
        "yearly_summary",
        aggregate_with_quantiles(projected_df, ["ipo_year"], aggregates),
    )


STAGES = {
    "validate": _validate,
    "ingest": _ingest,
    "merge": _merge,
    "enrich": _enrich,
    "summarize": _summarize,
}


def responses_to_yearly_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stage: str | None = None,
    *,
    first_year: int = FIRST_YEAR,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Validate, ingest, merge and enrich raw responses to produce the yearly summary.

    Each stage reads the tables written by earlier stages. Completed stages are recorded in a bookmark in the output
    directory, so an interrupted run resumes where it stopped. If the input files or settings change, the job restarts
    from the first stage. Passing ``stage`` runs only that stage, even if it already completed, and returns its table;
    all downstream stages are then marked as not yet run.
    """
    output = JobOutput(spark, output_dir)
    stage_names = list(STAGES)
    crawl = _Crawl(read_table(spark, data_dir, "payloads"), first_year, max_attempts)
    input_signature = [
        compute_table_fingerprint(spark, data_dir, "payloads"),
        first_year,
        max_attempts,
    ]
    bookmark = Bookmark(output.folder / "finished_stages")
    saved_state = bookmark.read()
    completed_count = (
        len(saved_state["stages"])
        if saved_state.get("source") == input_signature
        else 0
    )

    def run_stage(name: str) -> DataFrame:
        log.info("running stage %s", name)
        upstream_stages = stage_names[: stage_names.index(name)]
        bookmark.write({"source": input_signature, "stages": upstream_stages})
        result_df = STAGES[name](output, crawl)
        bookmark.write({"source": input_signature, "stages": [*upstream_stages, name]})
        return result_df

    if stage is None:
        for name in stage_names[completed_count:]:
            run_stage(name)
        return output.table("yearly_summary").read()
    if stage not in stage_names[: completed_count + 1]:
        raise ValueError(
            f"cannot run stage {stage!r} now; the choice is {', '.join(stage_names[: completed_count + 1])}"
        )
    return run_stage(stage)


def update_offerings_from_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_year: int = FIRST_YEAR,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Update the offerings table from raw responses: stage, merge, upsert and backfill returns.

    Run this after every crawl with the same output directory. Each run processes all landed responses against the
    current table, so the job is idempotent and an interrupted run can simply be restarted.
    """
    output = JobOutput(spark, output_dir)
    crawl = _Crawl(read_table(spark, data_dir, "payloads"), first_year, max_attempts)
    table, validated_df = run_concurrently(
        spark,
        [
            lambda: get_or_create_offerings_table(output, data_dir, ["ipo_year"]),
            lambda: _validate(output, crawl),
        ],
    )
    issue_matches = staging.match_issues_to_details(validated_df, first_year)
    staged_dfs = run_concurrently(
        spark,
        [
            lambda: steps.stage_issues(
                output, crawl.payloads, validated_df, issue_matches
            ),
            lambda: steps.stage_bids(output, validated_df, issue_matches),
        ],
    )
    steps.upsert_batch(output, table, merging.merge_offerings(*staged_dfs))
    steps.backfill_returns_from_responses(output, table, validated_df)
    return table.read().select(*OFFERINGS_SCHEMA.names)


def refresh_and_republish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Publish the analysis before and after upserting the staged batch, and return both reports' per-period metrics.

    Run 1 starts from the offerings in ``data_dir``, and run 2 from the table that run 1 wrote. Each run backfills
    returns for the rows pending at that point. The output directory retains the table and report from run 2.
    """
    output = JobOutput(spark, output_dir)
    prices = read_table(spark, data_dir, "prices")
    table = output.table("offerings", OFFERING_KEY, ["ipo_year"])

    def backfill_and_publish(run_no: int) -> DataFrame:
        steps.backfill_returns_from_history(output, table, prices, window_days)
        analysis.analysis_report(spark, output.folder.path, output.folder.path)
        published_df = spark.read.parquet(
            output.chart_folder(analysis.gain_by_period.__name__).path
        )
        # Materialize the result because the next run overwrites the report.
        return materialize(published_df.select(lit(run_no).alias("run_no"), "*"))

    table.replace(nans_to_nulls(read_table(spark, data_dir, "offerings")))
    first_run_df = backfill_and_publish(1)
    staged_dfs = (
        read_table(spark, data_dir, name) for name in ("issues_raw", "bids_raw")
    )
    steps.upsert_batch(output, table, merging.merge_offerings(*staged_dfs))
    return first_run_df.unionByName(backfill_and_publish(2))
