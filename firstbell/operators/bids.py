"""Clean the staged bids and pivot them into demand per symbol."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, count, lower, when

from firstbell.functions.aggregates import first_non_null
from firstbell.functions.market import INVESTOR_CLASSES, investor_class
from firstbell.functions.numbers import decimal_number, strip_commas
from firstbell.functions.text import placeholder_to_null
from firstbell.operators.rows import with_column_evaluated_once
from firstbell.schemas import BID_METRIC_COLUMNS, DEMAND_COLUMNS

_INVESTOR_CLASS_BY_PREFIX = {name.lower(): name for name, _, _ in INVESTOR_CLASSES}


def clean_bids(bids_raw: DataFrame) -> DataFrame:
    """Parse the bid metrics and map labels to investor classes. Sub-categories and unknown labels are dropped."""
    labelled_df = bids_raw.withColumn(
        "label", lower(placeholder_to_null(col("category")))
    )
    classified_df = with_column_evaluated_once(
        labelled_df, "investor_class", investor_class(col("label"))
    )
    return classified_df.filter(col("investor_class").isNotNull()).select(
        "bid_seq",
        placeholder_to_null(col("symbol")).alias("symbol"),
        "investor_class",
        *(
            decimal_number(strip_commas(col(name))).alias(name)
            for name in BID_METRIC_COLUMNS
        ),
    )


def count_bids_by_class(bids: DataFrame) -> DataFrame:
    """Count the cleaned bids in each investor class."""
    return bids.groupBy("investor_class").agg(count("*").alias("bid_count"))


def build_bid_book(bids: DataFrame) -> DataFrame:
    """Return one row per symbol and investor class, with the first non-null value of each metric."""
    first_values = (
        first_non_null(col(name), col("bid_seq")).alias(name)
        for name in BID_METRIC_COLUMNS
    )
    valid_df = bids.filter(col("symbol").isNotNull())
    return valid_df.groupBy("symbol", "investor_class").agg(
        count("*").alias("bid_count"), *first_values
    )


def pivot_demand_by_symbol(bids: DataFrame) -> DataFrame:
    """Pivot bids to one row per symbol, with the first non-null value per investor class and metric.

    Symbols with no metric values are dropped. The pivot is a single conditional aggregation with map-side combine.
    """

    def build_pivot_column(column: str) -> Column:
        prefix, metric = column.split("_", 1)
        class_value = when(
            col("investor_class") == _INVESTOR_CLASS_BY_PREFIX[prefix], col(metric)
        )
        return first_non_null(class_value, col("bid_seq")).alias(column)

    has_metric = bool_or(coalesce(*BID_METRIC_COLUMNS).isNotNull()).alias("has_figure")
    demand_df = (
        bids.filter(col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(has_metric, *map(build_pivot_column, DEMAND_COLUMNS))
    )
    return demand_df.filter("has_figure").drop("has_figure")
