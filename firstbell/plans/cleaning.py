"""Jobs that clean the staged issues and bids, and build and refresh the offerings table from them."""

from pyspark.sql import DataFrame, SparkSession

from firstbell.concurrency import run_concurrently
from firstbell.operators import bids, issues, merging, profiling
from firstbell.operators.joins import lookup_join
from firstbell.plans import steps
from firstbell.schemas import (
    DATE_COLUMNS,
    MERGED_COLUMNS,
    OFFERING_KEY,
    OFFERINGS_SCHEMA,
)
from firstbell.sources import offerings_csv
from firstbell.sources.output import JobOutput
from firstbell.sources.tables import read_table, get_or_create_offerings_table


def stage_issue_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace placeholders such as '-' and 'N/A' with nulls and write the staged issues."""
    cleaned_df = issues.placeholders_to_nulls(read_table(spark, data_dir, "issues_raw"))
    return JobOutput(spark, output_dir).stage("issues_raw", cleaned_df)


def parse_issue_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each issue's price, price band, face value and lot size from free text."""
    return issues.with_parsed_amounts(read_table(spark, data_dir, "issues_raw")).select(
        "issue_seq", *issues.AMOUNT_COLUMNS
    )


def parse_issue_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each issue's opening, closing and listing dates, and derive the opening year and month."""
    parsed_df = issues.with_parsed_dates(read_table(spark, data_dir, "issues_raw"))
    return parsed_df.select("issue_seq", *DATE_COLUMNS, "ipo_year", "ipo_month")


def clean_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter bids to top-level investor classes and parse their numeric columns."""
    return bids.clean_bids(read_table(spark, data_dir, "bids_raw"))


def investor_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bids per investor class, to show what the label classification rules match."""
    return bids.count_bids_by_class(clean_bids(spark, data_dir))


def bids_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot demand to one row per symbol, with columns for each investor class."""
    return bids.pivot_demand_by_symbol(clean_bids(spark, data_dir))


def _load_merged_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return merging.merge_offerings(
        read_table(spark, data_dir, "issues_raw"),
        read_table(spark, data_dir, "bids_raw"),
    )


def build_offerings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge staged issues and bids into ``offerings``, export it as CSV, and report column completeness."""
    output = JobOutput(spark, output_dir)
    offerings = output.store("offerings", _load_merged_batch(spark, data_dir))
    run_concurrently(
        spark,
        [
            lambda: offerings_csv.write_export(
                offerings, output.folder / "offerings_csv"
            ),
            lambda: output.report(
                "investor_class_counts", investor_class_counts(spark, data_dir)
            ),
            lambda: output.report(
                "column_completeness",
                profiling.compute_completeness(offerings, MERGED_COLUMNS),
            ),
        ],
    )
    return offerings


def refresh_offerings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the staged batch into the offerings table, and return the table with the action applied to each row.

    Batch rows without a symbol or a start date cannot be matched and are quarantined. New offerings get
    sequence numbers after the existing ones.
    """
    output = JobOutput(spark, output_dir)
    table = get_or_create_offerings_table(output, data_dir, partition_by=["ipo_year"])
    changes = steps.upsert_batch(output, table, _load_merged_batch(spark, data_dir))
    refreshed_df = lookup_join(
        table.read(), changes.select(*OFFERING_KEY, "action"), OFFERING_KEY
    )
    return refreshed_df.fillna({"action": "kept"}).select(
        "action", *OFFERINGS_SCHEMA.names
    )
