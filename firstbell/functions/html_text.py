"""Extract tables from HTML that may be malformed.

Pages are split into rows and cells in the JVM. Only cells that contain an HTML entity are sent to Python.
"""

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    get,
    lit,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)

from firstbell.functions.text import WHITE_SPACE, strip

_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+(?:>|\z)"""
_MARKUP = (
    "(?is)<(?:"
    + "|".join(
        [
            rf"(/?t(?:able|[rdh]))(?=[\s/>]){_ATTRIBUTES}",
            rf"(script|style)(?=[\s/>]){_ATTRIBUTES}.*?(?:</\2(?=[\s/>])[^>]*+>|\z)",
            rf"/?[a-z]{_ATTRIBUTES}",
            r"!--.*?(?:-->|\z)",
            r"[!?/][^>]*+(?:>|\z)",
        ]
    )
    + ")"
)

# Replaces comments, scripts and non-table tags. Table tags keep their name: <td class=c> becomes <!td>.
_TAG_SEPARATOR = "<!>"


def extract_table_rows(page: Column, table_index: int) -> Column:
    """Extract the rows of the table at 0-based ``table_index``, as input for :func:`extract_row_cells`.

    Returns null if the page has no such table.
    """
    normalized_html = regexp_replace(page, _MARKUP, "<!$1>")
    after_table_tag = get(split(normalized_html, "(?i)<!table>"), table_index + 1)
    table = get(split(after_table_tag, "(?i)<!/table>", 2), 0)
    return regexp_extract_all(table, lit("(?i)<!tr>((?:[^<]++|<(?!!/?tr>))*+)"), 1)


def extract_row_cells(row: Column) -> Column:
    """Extract the ``td`` cells of a row, as input for :func:`extract_cell_text`."""
    return regexp_extract_all(row, lit("(?i)<!td>((?:[^<]++|<(?!!/?t[dh]>))*+)"), 1)


def extract_cell_text(cell: Column) -> Column:
    """Extract a cell's text by unescaping, trimming and concatenating the fragments between its tags."""

    def unescape_cell(text: str) -> str:
        return "".join(
            html.unescape(fragment).strip(WHITE_SPACE)
            for fragment in text.split(_TAG_SEPARATOR)
        )

    # Nested functions are serialized with the job, so executors do not need this package installed.
    @pandas_udf("string")
    def unescape_udf(cells: pd.Series) -> pd.Series:
        return cells.map(unescape_cell, na_action="ignore")

    plain_text = array_join(
        transform(split(cell, _TAG_SEPARATOR), lambda fragment: strip(fragment)), ""
    )
    return coalesce(unescape_udf(when(cell.contains("&"), cell)), plain_text)
