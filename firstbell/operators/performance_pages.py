"""Parsing and aggregation of the secondary data source: web pages that track listing performance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    get,
    inline,
    size,
    struct,
    transform,
    when,
)

from firstbell.functions.aggregates import percent_where
from firstbell.functions.html_text import (
    extract_cell_text,
    extract_row_cells,
    extract_table_rows,
)
from firstbell.functions.numbers import percent_number
from firstbell.operators.rows import with_column_evaluated_once

# The first table on each page is the navigation menu.
PERFORMANCE_TABLE_INDEX = 1
CELL_COLUMNS = ("company", "listing_gain_text", "current_gain_text")


def parse_page_tables(pages_df: DataFrame) -> DataFrame:
    """Parse each page's performance table into ``data_rows``, which is null if the table is missing.

    Data rows are the rows after the header that have exactly three cells.
    """

    def parse_row(row: Column, position: Column) -> Column:
        return struct(position.alias("row_pos"), extract_row_cells(row).alias("cells"))

    parsed_rows = transform(
        extract_table_rows(col("html"), PERFORMANCE_TABLE_INDEX), parse_row
    )
    data_rows = F.filter(
        parsed_rows,
        lambda row: (row["row_pos"] > 0) & (size(row["cells"]) == len(CELL_COLUMNS)),
    )
    return with_column_evaluated_once(pages_df, "data_rows", data_rows).select(
        "page_id", "page_year", "data_rows"
    )


def extract_performance_rows(tables_df: DataFrame) -> DataFrame:
    """Explode the output of :func:`parse_page_tables` into one record of cell text per data row."""
    text_cols = (
        extract_cell_text(get("cells", index)).alias(name)
        for index, name in enumerate(CELL_COLUMNS)
    )
    return tables_df.select("*", inline("data_rows")).select(
        "page_id", "row_pos", *text_cols, "page_year"
    )


def unusable_pages(tables_df: DataFrame) -> DataFrame:
    """Return the pages from :func:`parse_page_tables` that have no data rows, with the reason."""
    problem = when(col("data_rows").isNull(), "no_second_table").when(
        size("data_rows") == 0, "no_data_rows"
    )
    return tables_df.filter(problem.isNotNull()).select(
        "page_id", "page_year", problem.alias("problem")
    )


def summarize_performance_by_year(performance_df: DataFrame) -> DataFrame:
    """Aggregate the listing and current gains reported by the source, per page year."""
    gains_df = performance_df.select(
        "page_year",
        percent_number(col("listing_gain_text")).alias("on_listing"),
        percent_number(col("current_gain_text")).alias("to_date"),
    )
    return gains_df.groupBy("page_year").agg(
        count("*").alias("row_count"),
        count("on_listing").alias("parsed_count"),
        avg("on_listing").alias("mean_listing_gain"),
        avg("to_date").alias("mean_current_gain"),
        percent_where(col("on_listing") > 0).alias("hit_rate"),
    )
