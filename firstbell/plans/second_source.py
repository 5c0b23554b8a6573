"""Jobs that process HTML pages from a secondary source, used to cross-check the primary data."""

from pyspark.sql import DataFrame, SparkSession

from firstbell.operators import cross_check, performance_pages
from firstbell.scratch import checkpoint
from firstbell.sources.output import JobOutput
from firstbell.sources.tables import read_table


def _read_page_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance_pages.parse_page_tables(
        read_table(spark, data_dir, "html_pages")
    )


def _read_performance_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance_pages.extract_performance_rows(
        _read_page_tables(spark, data_dir)
    )


def ingest_performance_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the rows of each page's performance table to ``performance``, and report pages without one."""
    output = JobOutput(spark, output_dir)
    tables = checkpoint(_read_page_tables(spark, data_dir))
    output.report("unusable_pages", performance_pages.unusable_pages(tables))
    return output.stage(
        "performance", performance_pages.extract_performance_rows(tables)
    )


def performance_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the gains reported on the pages by year."""
    return performance_pages.summarize_performance_by_year(
        _read_performance_rows(spark, data_dir)
    )


def cross_check_listing_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each page row matches the company's stored first-day gain."""
    return cross_check.cross_check_gains(
        _read_performance_rows(spark, data_dir),
        read_table(spark, data_dir, "offerings"),
    )


def link_company_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match page rows to offerings where a misspelt company name prevents an exact match."""
    return cross_check.fuzzy_match_companies(
        _read_performance_rows(spark, data_dir),
        read_table(spark, data_dir, "offerings"),
    )
