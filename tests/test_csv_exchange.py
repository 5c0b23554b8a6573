"""Tests for CSV import, checked against Python's csv module, and for the export round trip."""

import csv
import io
import math
import random
from datetime import date, datetime
from itertools import cycle
from pathlib import Path

from pyspark.sql.functions import spark_partition_id

from firstbell.files import HadoopPath
from firstbell.functions.text import NULL_PLACEHOLDERS
from firstbell.plans import analysis, csv_exchange
from firstbell.schemas import OFFERINGS_SCHEMA
from firstbell.sources import csv_records
from firstbell.sources.offerings_csv import HEADERS
from tests.support import (
    NAN,
    assert_same_rows,
    load,
    to_records,
    run_named_query,
    get_stored_table,
)

DATE_FORMATS = (
    "%d-%b-%Y",
    "%d-%B-%Y",
    "%Y-%m-%d %H:%M:%S",
    "%Y-%m-%d",
    "%m/%d/%Y",
    "%d %b %Y",
    "%b %d, %Y",
)


def try_convert(convert, *args):
    try:
        return convert(*args)
    except ValueError:
        return None


def parse_cell(text: str, column: str):
    type_name = OFFERINGS_SCHEMA[column].dataType.typeName()
    if text in NULL_PLACEHOLDERS:
        return None
    if type_name == "string":
        return text
    if type_name == "date":
        timestamps = (
            try_convert(datetime.strptime, text.strip(), date_format)
            for date_format in DATE_FORMATS
        )
        return next((timestamp.date() for timestamp in timestamps if timestamp), None)
    number = try_convert(float, text)
    if number is None or not math.isfinite(number):
        return None
    if type_name == "double":
        return number
    return int(number) if number.is_integer() else None


def test_sample_files_match_csv_module(spark, data_dir, out):
    expected, expected_quarantined = [], []
    for file in load(data_dir, "offering_files"):
        for record in csv.DictReader(
            io.StringIO(file["csv_text"], newline=""), restval=""
        ):
            if None in record:
                expected_quarantined.append((file["file_id"],))
                continue
            values = (
                parse_cell(record.get(header, ""), column)
                for column, header in HEADERS.items()
            )
            expected.append((file["file_id"], *values))

    assert_same_rows(csv_exchange.read_offerings_csv(spark, data_dir, out), expected)
    assert expected_quarantined
    assert_same_rows(
        get_stored_table(spark, out, "quarantine/csv_records").read().select("file_id"),
        expected_quarantined,
    )

    numbered_rows = [
        (issue_seq, *row[1:])
        for issue_seq, row in enumerate(
            sorted(expected, key=lambda row: row[0]), start=1
        )
    ]
    assert_same_rows(csv_exchange.import_offerings_csv(spark, data_dir), numbered_rows)


def test_parses_each_file_with_its_own_header(spark, tables, out):
    # Synthetic files with quoting edge cases and deliberately malformed records.
    texts = [
        'Symbol,Registrar,IPO Year\r\nA,"x,""y""\r\n\r\nz\\",2021.0\r\n\r\nB\r\nC,,,\r\n""\r\n',
        '\N{ZERO WIDTH NO-BREAK SPACE}IPO Year,Unknown,Symbol\n2021.5,?,5" pipe\nN/A,,"-"',
        "",
        "Symbol",
        f'Symbol\n"{"long, " * 50_000}"',
    ]
    files = [{"file_name": "same name.csv", "csv_text": text} for text in texts]
    offerings_df = csv_exchange.read_offerings_csv(
        spark, tables(offering_files=files), out
    )

    expected = [
        (1, "A", 'x,"y"\r\n\r\nz\\', 2021),
        (1, "B", None, None),
        (1, None, None, None),
        (2, '5" pipe', None, None),
        (2, None, None, None),
        (5, "long, " * 50_000, None, None),
    ]
    assert_same_rows(
        offerings_df.select("file_id", "symbol", "registrar", "ipo_year"), expected
    )
    assert_same_rows(
        get_stored_table(spark, out, "quarantine/csv_records").read(), [(1, 3, "C,,,")]
    )


def test_imports_csv_directory_as_table_for_downstream_jobs(spark, tmp_path, out):
    header = "Symbol,Security Type,IPO Year,Listing Day Gain (%)\n"
    (tmp_path / "b.csv").write_text(header + "LAST,SME,2021.0,30\n")
    (tmp_path / "a.csv").write_text(header + "ONE,EQ,2021,-10\nTWO,EQ,,\n")
    (tmp_path / "notes.txt").write_text("Symbol\nIGNORED\n")

    imported_df = csv_exchange.import_offerings_csv(spark, str(tmp_path), out)
    assert_same_rows(
        imported_df.select("issue_seq", "symbol"), [(1, "ONE"), (2, "TWO"), (3, "LAST")]
    )
    assert_same_rows(analysis.hit_rate_by_year(spark, out), [(2021, 2, 50.0)])


def test_reads_file_with_multiline_fields_in_many_splits(spark, tmp_path, settings):
    rng = random.Random(0)
    fragments = ["a", "b c", ",", '"', '""', "\n", "\r\n", "\n\n", ',"', '",']
    rows = [
        [
            "s" + "".join(rng.choices(fragments, k=rng.choice([0, 3, 8, 300])))
            for _ in "ab"
        ]
        for _ in range(300)
    ]
    with (tmp_path / "all.csv").open("w", newline="") as file:
        file.write('Symbol,Registrar\r\n5" pipe,x\r\n\r\n')
        csv.writer(file).writerows(rows)

    settings({"spark.sql.files.maxPartitionBytes": "500"})
    assert (
        csv_records.read_lines(HadoopPath(spark, tmp_path))
        .select("piece")
        .distinct()
        .count()
        > 100
    )
    imported_df = csv_exchange.import_offerings_csv(spark, str(tmp_path)).select(
        "issue_seq", "symbol", "registrar"
    )
    assert_same_rows(
        imported_df,
        [
            (issue_seq, *row)
            for issue_seq, row in enumerate([['5" pipe', "x"], *rows], start=1)
        ],
    )


def test_packs_small_files_into_shared_tasks_unless_open_cost_is_configured(
    spark, tmp_path, settings
):
    parallelism = spark.sparkContext.defaultParallelism
    open_cost_key = "spark.sql.files.openCostInBytes"
    for i in range(20 * parallelism):
        (tmp_path / f"{i}.csv").write_text("Symbol\n")
    settings({"spark.sql.files.maxPartitionBytes": "8m"})

    def count_read_tasks() -> int:
        lines_df = csv_records.read_lines(HadoopPath(spark, tmp_path))
        partition_ids_df = csv_records.assemble_records(
            lines_df.withColumn("line", spark_partition_id().cast("string"))
        )
        assert partition_ids_df.count() == 20 * parallelism
        return partition_ids_df.select("record").distinct().count()

    assert count_read_tasks() <= 2 * parallelism
    assert spark.conf.get(open_cost_key, None) is None
    spark.conf.set(open_cost_key, "8m")
    try:
        assert count_read_tasks() == 20 * parallelism
        assert spark.conf.get(open_cost_key) == "8m"
    finally:
        spark.conf.unset(open_cost_key)


def test_skips_null_and_blank_files_and_concatenates_files_with_same_id(spark, tables):
    files = [
        (1, None),
        (2, ""),
        (3, "\n\r\n"),
        (4, "Symbol\nA"),
        (4, "Symbol\nA"),
        (None, "Symbol\nB"),
    ]
    data_dir = tables(
        offering_files=[
            {"file_id": file_id, "csv_text": text} for file_id, text in files
        ]
    )
    offerings_df = csv_exchange.read_offerings_csv(spark, data_dir).select(
        "file_id", "symbol"
    )
    assert_same_rows(offerings_df, [(4, "A"), (4, "Symbol"), (4, "A"), (None, "B")])


def test_export_round_trips_edge_case_values(spark, tables):
    texts = [
        'a,"b"',
        '"',
        '""',
        "\\",
        'x\\"',
        "1\n2",
        "1\r\n2",
        "1\r2\r",
        " padded\t",
        " ",
        "वस्त्र ₹",
        "#",
        "NA",
    ]
    numbers = [0.1 + 0.2, 1e-300, 1.7976931348623157e308, -12345678.123456789]
    offerings = [
        {
            "symbol": text,
            "registrar": text,
            "day_gain": number,
            "lot_size": 2**62,
            "end_date": date(1, 2, 3),
        }
        for text, number in zip(texts, cycle(numbers))
    ]
    data_dir = tables(offerings=[*offerings, {"symbol": "", "day_gain": NAN}])

    actual = to_records(
        csv_exchange.export_offerings_csv(spark, data_dir)
        .orderBy("row_no")
        .select(*offerings[0])
    )
    assert actual == [*offerings, dict.fromkeys(offerings[0])]


def test_export_is_sorted_by_year_and_overwrites_previous_export(
    spark, small_dir, rough_dir, out, many_partitions
):
    csv_exchange.export_offerings_csv(spark, small_dir, out)
    expected = run_named_query(rough_dir, "export_offerings_csv")
    assert_same_rows(csv_exchange.export_offerings_csv(spark, rough_dir, out), expected)

    part_files = sorted(Path(out, "offerings_csv").glob("*.csv"))
    written_rows = []
    for part_file in part_files:
        with part_file.open(encoding="utf-8", newline="") as file:
            header, *records = csv.reader(file)
        assert header == ["issue_seq", *HEADERS.values()]
        written_rows += [(int(record[0]), record[5]) for record in records]
    assert len(part_files) > 1
    assert written_rows == [
        (row["issue_seq"], str(row["start_date"] or ""))
        for row in to_records(expected.sort_by("row_no"))
    ]
