"""Lossless CSV export of the offerings table, and permissive import of external CSV files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    col,
    lit,
    size,
    transform,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

from firstbell.files import HadoopPath
from firstbell.functions.csv_text import split_fields
from firstbell.functions.dates import parse_date
from firstbell.functions.numbers import decimal_number, parse_integer
from firstbell.functions.text import placeholder_to_null
from firstbell.operators.joins import join_group_stats
from firstbell.operators.ordering import with_presorted_row_number, with_row_number
from firstbell.operators.rows import nans_to_nulls
from firstbell.schemas import OFFERINGS_SCHEMA
from firstbell.scratch import checkpoint
from firstbell.sources.csv_records import assemble_records

# Maps each column name to its CSV header.
HEADERS = {
    "symbol": "Symbol",
    "company_name": "Company Name",
    "security_type": "Security Type",
    "ipo_year": "IPO Year",
    "start_date": "IPO Start Date",
    "end_date": "IPO End Date",
    "listing_date": "Listing Date",
    "issue_price": "Issue Price (₹)",
    "band_low": "Price Band Low (₹)",
    "band_high": "Price Band High (₹)",
    "face_value": "Face Value (₹)",
    "lot_size": "Lot Size (shares)",
    "issue_size": "Issue Size",
    "issue_type": "Issue Type",
    "listing_at": "Listing At",
    "categories": "Categories",
    "registrar": "Registrar",
    "qib_subscription": "QIB Subscription (x)",
    "nii_subscription": "NII Subscription (x)",
    "rii_subscription": "RII Subscription (x)",
    "employee_subscription": "Employee Subscription (x)",
    "total_subscription": "Total Subscription (x)",
    "qib_shares_offered": "QIB Shares Offered",
    "nii_shares_offered": "NII Shares Offered",
    "rii_shares_offered": "RII Shares Offered",
    "total_shares_offered": "Total Shares Offered",
    "qib_shares_bid": "QIB Shares Bid For",
    "nii_shares_bid": "NII Shares Bid For",
    "rii_shares_bid": "RII Shares Bid For",
    "total_shares_bid": "Total Shares Bid For",
    "day_close": "Listing Day Close (₹)",
    "week_close": "Listing Week Close (₹)",
    "day_gain": "Listing Day Gain (%)",
    "week_gain": "Listing Week Gain (%)",
}

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
}


def write_export(offerings: DataFrame, export_dir: HadoopPath) -> None:
    """Write the offerings as CSV, sorted by year with nulls last. The sort order holds across files in name order."""
    sorted_df = (
        nans_to_nulls(offerings)
        .orderBy(asc_nulls_last("ipo_year"), "issue_seq")
        .withColumnsRenamed(HEADERS)
    )
    sorted_df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(
        export_dir.path,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_export(
    export_dir: HadoopPath, schema: StructType = OFFERINGS_SCHEMA
) -> DataFrame:
    """Read the output of :func:`write_export` with the given schema. Fails on mismatched headers or malformed rows."""
    csv_schema = StructType(
        [
            StructField(HEADERS.get(field.name, field.name), field.dataType)
            for field in schema
        ]
    )
    reader = export_dir.spark.read.schema(csv_schema).options(**_CSV_OPTIONS)
    return reader.csv(
        export_dir.path, multiLine=True, enforceSchema=False, mode="FAILFAST"
    ).toDF(*schema.names)


def read_numbered_export(export_dir: HadoopPath) -> DataFrame:
    """Like :func:`read_export`, but add ``row_no``, each row's 1-based position across the files."""
    return with_presorted_row_number(
        read_export(export_dir), col("_metadata.file_name")
    )


def parse_file_records(lines: DataFrame) -> DataFrame:
    """Return one row per data record with its ``fields``, its header's ``width``, and the known columns' ``positions``.

    The parsed records are checkpointed, so reusing the result does not parse the text again.
    """
    parsed = checkpoint(
        assemble_records(lines).withColumn("fields", split_fields(col("record")))
    )
    known_headers = lit(list(HEADERS.values()))
    positions = transform(
        known_headers, lambda header: array_position("fields", header).cast("int") - 1
    ).alias("positions")
    header_layouts = parsed.filter(col("record_no") == 0).select(
        "file_id", size("fields").alias("width"), positions
    )
    return join_group_stats(
        parsed.filter(col("record_no") > 0), header_layouts, ["file_id"]
    )


def _has_extra_fields() -> Column:
    return size("fields") > col("width")


def get_malformed_records(records: DataFrame) -> DataFrame:
    """Return records with more fields than their header, whose fields cannot be reliably mapped to columns."""
    return records.filter(_has_extra_fields()).select("file_id", "record_no", "record")


def parse_offerings(records: DataFrame) -> DataFrame:
    """Parse well-formed records into typed offerings with their ``file_id``. Missing columns and invalid values are null."""
    return _cast_records(records.filter(~_has_extra_fields()), "file_id")


def parse_numbered_offerings(records: DataFrame) -> DataFrame:
    """Like :func:`parse_offerings`, but identify rows by an ``issue_seq`` assigned in file and record order."""
    valid_records = records.filter(~_has_extra_fields()).select(
        "file_id", "record_no", "positions", "fields"
    )
    return _cast_records(
        with_row_number(valid_records, ["file_id", "record_no"], "issue_seq"),
        "issue_seq",
    )


def _cast_records(records: DataFrame, id_column: str) -> DataFrame:
    field_exprs = (
        f"get(fields, positions[{index}]) AS {name}"
        for index, name in enumerate(HEADERS)
    )
    raw_df = records.selectExpr(id_column, *field_exprs)
    return raw_df.withColumns(
        {
            name: _cast_text(col(name), OFFERINGS_SCHEMA[name].dataType)
            for name in HEADERS
        }
    )


def _cast_text(text: Column, data_type: DataType) -> Column:
    match data_type:
        case StringType():
            return placeholder_to_null(text)
        case DateType():
            return parse_date(text)
        case DoubleType():
            return decimal_number(text)
        case _:
            return parse_integer(text, data_type)
