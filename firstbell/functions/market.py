"""Market constants and expressions for security types, trading series, investor classes and listing gains."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import lit, try_divide, when

from firstbell.functions.numbers import nan_to_null

EQUITY_TYPES = ("EQ", "BE", "SM", "SME")

MAIN_SERIES = "EQ"
SME_SERIES = "SM"

MAINBOARD = "Mainboard (EQ)"
SME_BOARD = "SME"

# Each entry is (investor class, keywords that identify it, keywords that indicate a subcategory).
# The first class with a keyword in the label takes precedence.
INVESTOR_CLASSES = (
    ("Total", ("total",), ()),
    (
        "QIB",
        ("qualified institutional", "qib"),
        ("foreign", "domestic", "mutual", "others", "insurance"),
    ),
    ("NII", ("non institutional", "nii"), ("more than", "less than")),
    ("RII", ("retail", "rii"), ()),
    ("Employee", ("employee",), ()),
)


def preferred_series(security_type: Column) -> Column:
    """Return the series to look up first for an issue: SM for type SME, EQ for all other types, including SM."""
    return when(security_type == "SME", SME_SERIES).otherwise(MAIN_SERIES)


def listing_board(security_type: Column) -> Column:
    """Return the board an equity listing is analysed under. Type BE is treated as SME here, but not in the models."""
    return when(security_type == "EQ", MAINBOARD).otherwise(SME_BOARD)


def listing_gain_pct(close: Column, issue_price: Column) -> Column:
    """Return the percentage change from the issue price, or null if the issue price is 0."""
    return try_divide(close - issue_price, issue_price) * 100


def gain_label(gain_pct: Column) -> Column:
    """Return 1 for a positive gain, 0 for a flat listing or a loss, and null if the gain is unknown."""
    return (nan_to_null(gain_pct) > 0).cast("int")


def investor_class(lowercase_label: Column) -> Column:
    """Map a lowercase bid label to its investor class.

    Returns 'Other' for a null label, and null for subcategories and unrecognized labels.
    """

    def contains_any(keywords: tuple[str, ...]) -> Column:
        return reduce(operator.or_, map(lowercase_label.contains, keywords), lit(False))

    class_expr = when(lowercase_label.isNull(), "Other")
    for name, keywords, subcategory_keywords in INVESTOR_CLASSES:
        class_expr = class_expr.when(
            contains_any(keywords), when(~contains_any(subcategory_keywords), name)
        )
    return class_expr
