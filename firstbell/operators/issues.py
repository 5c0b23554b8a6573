"""Clean the staged issues: null out placeholders and parse amounts and dates. Every step is a projection."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, month, year

from firstbell.functions.dates import parse_date
from firstbell.functions.numbers import first_integer, first_number, last_number
from firstbell.functions.text import placeholder_to_null
from firstbell.schemas import DATE_COLUMNS

AMOUNT_COLUMNS = ("issue_price", "band_low", "band_high", "face_value", "lot_size")


def placeholders_to_nulls(df: DataFrame) -> DataFrame:
    """Replace placeholder values with null in every string column."""
    return df.withColumns(
        {
            name: placeholder_to_null(col(name))
            for name, dtype in df.dtypes
            if dtype == "string"
        }
    )


def with_parsed_amounts(issues: DataFrame) -> DataFrame:
    """Parse the amounts from free text. The price band's bounds are the first and last numbers in ``price_range``."""
    return issues.withColumns(
        {
            "issue_price": first_number(col("issue_price")),
            "band_low": first_number(col("price_range")),
            "band_high": last_number(col("price_range")),
            "face_value": first_number(col("face_value")),
            "lot_size": first_integer(col("lot_size")),
        }
    )


def with_parsed_dates(issues: DataFrame) -> DataFrame:
    """Parse the three date columns and add the year and month in which the issue opened."""
    parsed_df = issues.withColumns(
        {name: parse_date(col(name)) for name in DATE_COLUMNS}
    )
    return parsed_df.withColumns(
        {"ipo_year": year("start_date"), "ipo_month": month("start_date")}
    )


def clean_issues(issues_raw: DataFrame) -> DataFrame:
    """Return one cleaned, typed row per staged issue."""
    return placeholders_to_nulls(with_parsed_dates(with_parsed_amounts(issues_raw)))
