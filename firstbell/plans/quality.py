"""Jobs that profile the offerings table and the price history."""

from pyspark.sql import DataFrame, SparkSession

from firstbell.operators import populations, profiling
from firstbell.schemas import MERGED_COLUMNS, RETURN_COLUMNS
from firstbell.sources.tables import read_table


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-missing values in each column of the offerings table."""
    return profiling.compute_completeness(
        read_table(spark, data_dir, "offerings"), (*MERGED_COLUMNS, *RETURN_COLUMNS)
    )


def population_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and symbols for each offering population: all, equity, listed, labelled and pending."""
    return populations.count_populations(read_table(spark, data_dir, "offerings"))


def registrar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling of a registrar to its canonical name."""
    return profiling.count_registrar_spellings(read_table(spark, data_dir, "offerings"))


def issue_size_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each issue size as parsed for the models with its human-interpreted value."""
    return profiling.compare_parsed_issue_sizes(
        read_table(spark, data_dir, "offerings")
    )


def approx_price_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records, closing prices and approximate distinct symbols per year and series of the price history."""
    return profiling.compute_price_coverage(read_table(spark, data_dir, "prices"))
