"""Quote handling and field splitting for CSV text.

Spark's CSV reader applies one header to a whole directory, cannot distinguish empty fields from missing ones, and
cannot split files with multiline fields. These expressions allow files of any layout and size to be read in one scan.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}")?+[^,]*+'
_CLOSED_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'


def ends_in_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Check whether a line ends inside a quoted field. An opening quote only counts at the start of a field."""
    text = concat(lit('"'), line) if starts_in_quotes else line
    return text.rlike(rf'\A(?:{_CLOSED_FIELD},)*+"{_QUOTED_TEXT}\z')


def split_fields(record: Column) -> Column:
    """Split a record into fields, removing enclosing quotes and unescaping doubled quotes."""
    fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)
    return transform(fields, _unquote)


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, rf'^"({_QUOTED_TEXT})"', "$1")
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)
