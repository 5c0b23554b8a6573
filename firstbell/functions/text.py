"""String trimming, null placeholder handling and company name normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    lower,
    nullif,
    regexp_replace,
    substring_index,
    when,
)

# Every character with the Unicode White_Space property.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)

# Strings that feeds and spreadsheets use for missing values.
NULL_PLACEHOLDERS = ("", "-", "nan", "NaN", "NA", "N/A", "n/a", "null", "NULL", "None")


def strip(text: Column, characters: str = WHITE_SPACE) -> Column:
    """Remove ``characters`` from both ends. Spark's built-in ``trim`` only removes plain spaces."""
    return btrim(text, lit(characters))


def placeholder_to_null(text: Column) -> Column:
    """Replace placeholders with null. Matching is exact, with no trimming or case folding."""
    return when(~text.isin(*NULL_PLACEHOLDERS), text)


def registrar_name(registrar: Column) -> Column:
    """Trim a registrar's name and drop the address after the first comma."""
    return substring_index(strip(registrar), ",", 1)


def _normalize_name(name: Column) -> Column:
    return lower(regexp_replace(name, r"\P{Alnum}+", ""))


def company_key(name: Column) -> Column:
    """Normalize a name to lowercase ASCII letters and digits, removing one trailing 'limited' or 'ltd'.

    Returns null if the result is empty.
    """
    return nullif(regexp_replace(_normalize_name(name), "(limited|ltd)$", ""), lit(""))


def company_stem(name: Column) -> Column:
    """Like :func:`company_key`, but also remove 'Private' and any label attached to the suffix, as in 'Ltd.New'."""
    base_name = regexp_replace(
        name, r"(?iU)\s(?:(?:private|pvt)\.?\s++)?(?:limited|ltd)\S*+\s*+\z", ""
    )
    return nullif(_normalize_name(base_name), lit(""))
