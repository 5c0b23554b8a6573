"""Jobs that import and export the offerings table as CSV."""

from pyspark.sql import DataFrame, SparkSession

from firstbell.files import HadoopPath
from firstbell.scratch import scratch_folder
from firstbell.sources import csv_records, offerings_csv
from firstbell.sources.output import JobOutput
from firstbell.sources.tables import read_table


def _read_archived_records(spark: SparkSession, data_dir: str) -> DataFrame:
    with scratch_folder(spark) as temp_dir:
        lines = csv_records.stage_and_read_lines(
            read_table(spark, data_dir, "offering_files"), temp_dir
        )
        return offerings_csv.parse_file_records(lines)


def _quarantine_malformed_records(records: DataFrame, output: JobOutput) -> DataFrame:
    output.quarantine("csv_records").replace(
        offerings_csv.get_malformed_records(records)
    )
    return records


def read_offerings_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the archived CSV files and parse them into typed offerings, allowing for differing schemas.

    Records with more fields than their header are quarantined.
    """
    return offerings_csv.parse_offerings(
        _quarantine_malformed_records(
            _read_archived_records(spark, data_dir), JobOutput(spark, output_dir)
        )
    )


def import_offerings_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import merged CSV files into an ``offerings`` table with sequence numbers, for use by all other jobs.

    Reads the ``*.csv`` files in ``data_dir``, falling back to those archived in ``offering_files`` if there are none.
    """
    output = JobOutput(spark, output_dir)
    input_dir = HadoopPath(spark, data_dir)
    if input_dir.holds("*.csv"):
        records = offerings_csv.parse_file_records(
            csv_records.read_lines(input_dir / "*.csv")
        )
    else:
        records = _read_archived_records(spark, data_dir)
    return output.store(
        "offerings",
        offerings_csv.parse_numbered_offerings(
            _quarantine_malformed_records(records, output)
        ),
    )


def export_offerings_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the offerings as CSV sorted by year, then read the export back and return it with row numbers."""
    export_dir = JobOutput(spark, output_dir).folder / "offerings_csv"
    offerings_csv.write_export(read_table(spark, data_dir, "offerings"), export_dir)
    return offerings_csv.read_numbered_export(export_dir).select(
        "issue_seq", "row_no", *offerings_csv.HEADERS
    )
