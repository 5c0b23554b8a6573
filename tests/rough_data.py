"""Generate a deliberately corrupted copy of the sample tables for testing.

Nullable values are randomly set to null, floats are replaced with NaN or zero, responses are assigned to other
request IDs, and one hot symbol skews the data by taking a third of the rows.
"""

import random
from pathlib import Path

from firstbell.schemas import INPUT_SCHEMAS
from tests.support import NAN, load, write_tables

NON_NULL_COLUMNS = {
    "request_id",
    "kind",
    "attempt",
    "fetched_at",
    "loaded_at",
    "page_year",
    "file_name",
    "csv_text",
    "model_name",
    "scored_at",
    "model_bytes",
}
REDELIVERED_TABLES = ("payloads", "score_log")
HOT_SYMBOL = "HOTSYM"


def _corrupt_row(row: dict, rng: random.Random) -> dict:
    _, *non_key_columns = row
    for column in non_key_columns:
        random_value = rng.random()
        if column == "symbol" and random_value > 2 / 3:
            row[column] = HOT_SYMBOL
        elif column == "request_id" and random_value < 0.05:
            row[column] = rng.randrange(40)
        elif column not in NON_NULL_COLUMNS and random_value < 0.04:
            row[column] = None
        elif isinstance(row[column], float) and random_value < 0.1:
            row[column] = rng.choice((NAN, 0.0))
    return row


def write_dirty_copy(source_dir: str, target_dir: Path) -> str:
    rng, rows_by_table = random.Random(7), {}
    for table_name, schema in INPUT_SCHEMAS.items():
        rows_by_id = {row[schema.names[0]]: row for row in load(source_dir, table_name)}
        rows = [_corrupt_row(row, rng) for row in rows_by_id.values()]
        if table_name in REDELIVERED_TABLES:
            rows += rng.choices(rows, k=len(rows) // 10) + [rows[1]] * (len(rows) // 2)
        rng.shuffle(rows)
        rows_by_table[table_name] = rows
    return write_tables(target_dir, **rows_by_table)
