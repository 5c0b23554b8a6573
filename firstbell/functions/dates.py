"""Parse dates from strings in multiple formats."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, try_to_date, when

from firstbell.functions.text import strip


class DateFormat(NamedTuple):
    """A Spark date pattern and the regex that a value must match before it is parsed with that pattern.

    The regex keeps parsing strict and avoids the cost of an exception on every failed parse.
    """

    pattern: str
    shape: str


_YEAR = r"(?!0000)\d{4}"

SHORT_MONTH = DateFormat("d-MMM-yyyy", r"\d\d?-\p{Alpha}{3}-" + _YEAR)
FULL_MONTH = DateFormat("d-MMMM-yyyy", r"\d\d?-\p{Alpha}{4,9}-" + _YEAR)
ISO = DateFormat("yyyy-M-d", _YEAR + r"-\d\d?-\d\d?")
ISO_WITH_TIME = DateFormat("yyyy-M-d H:m:s", _YEAR + r"-\d\d?-\d\d? \d\d?:\d\d?:\d\d?")
SLASH_SEPARATED = DateFormat("M/d/yyyy", r"\d\d?/\d\d?/" + _YEAR)
SPACE_SEPARATED = DateFormat("d MMM yyyy", r"\d\d? \p{Alpha}{3} " + _YEAR)
MONTH_NAME_FIRST = DateFormat("MMM d, yyyy", r"\p{Alpha}{3} \d\d?, " + _YEAR)

ALL_DATE_FORMATS = (
    SHORT_MONTH,
    FULL_MONTH,
    ISO,
    ISO_WITH_TIME,
    SLASH_SEPARATED,
    SPACE_SEPARATED,
    MONTH_NAME_FIRST,
)


def parse_date_strict(text: Column, forms: Sequence[DateFormat]) -> Column:
    """Parse a string that exactly matches one of the formats. Returns null for other strings and invalid dates."""
    return coalesce(
        *(
            when(text.rlike(rf"^{fmt.shape}\z"), try_to_date(text, fmt.pattern))
            for fmt in forms
        )
    )


def parse_date(text: Column, forms: Sequence[DateFormat] = ALL_DATE_FORMATS) -> Column:
    """Trim surrounding whitespace, then parse with :func:`parse_date_strict`."""
    return parse_date_strict(strip(text), forms)
