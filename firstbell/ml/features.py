"""The nine pre-listing features, the label, and the chronological train/test split."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    month,
    struct,
    try_divide,
    unix_date,
    when,
)

from firstbell.functions.market import gain_label
from firstbell.functions.numbers import first_digit_run
from firstbell.operators.ordering import with_row_number
from firstbell.operators.populations import filter_labelled
from firstbell.operators.rows import nans_to_nulls

# Listed in model input order.
FEATURES = (
    "issue_price",
    "issue_size_number",
    "qib_subscription",
    "nii_subscription",
    "rii_subscription",
    "total_subscription",
    "ipo_year",
    "ipo_month",
    "is_sme",
)
LABELS = (0, 1)

TRAIN = "train"
TEST = "test"
TRAIN_SHARE = Fraction(4, 5)


def has_stored_years(offerings: DataFrame) -> bool:
    """Return whether any labelled row has an ``ipo_year``, checking all rows if none are labelled.

    Models train on the labelled rows, so the same check applies to scoring. A streaming DataFrame cannot be checked
    and is assumed to have stored years.
    """
    if offerings.isStreaming:
        return True
    reference_df = (
        offerings
        if filter_labelled(offerings).isEmpty()
        else filter_labelled(offerings)
    )
    return not reference_df.filter(col("ipo_year").isNotNull()).isEmpty()


def with_features(offerings: DataFrame, stored_years: bool | None = None) -> DataFrame:
    """Add the feature columns as doubles, identically for training and scoring. Missing values stay null.

    The stored ``ipo_year`` is used unless the table has no stored years, in which case it is derived from
    ``start_date``. Pass ``stored_years`` to reuse a :func:`has_stored_years` result computed on other rows.
    """
    if stored_years is None:
        stored_years = has_stored_years(offerings)
    year = col("ipo_year") if stored_years else F.year("start_date")
    return nans_to_nulls(offerings).withColumns(
        {
            "issue_size_number": first_digit_run(col("issue_size")),
            "ipo_year": year.cast("double"),
            "ipo_month": month("start_date").cast("double"),
            "is_sme": when(col("security_type").isin("SME", "SM"), 1.0).otherwise(0.0),
        }
    )


def build_examples(offerings: DataFrame) -> DataFrame:
    """Return the label and features of every offering with a known first-day gain, regardless of security type."""
    label = gain_label(col("day_gain")).alias("label")
    return with_features(filter_labelled(offerings)).select(
        "issue_seq", "start_date", label, *FEATURES
    )


def _chronological_sort_keys() -> list[Column]:
    day = unix_date("start_date")
    return [
        day.isNull().alias("is_undated"),
        coalesce(day, lit(0)).alias("day"),
        col("issue_seq"),
    ]


def build_split_index(df: DataFrame, train_share: Fraction = TRAIN_SHARE) -> DataFrame:
    """Return each row's ``issue_seq`` and ``start_date``, with its chronological ``row_no`` and its ``split_name``."""
    numbered = with_row_number(
        df.select("issue_seq", "start_date"), _chronological_sort_keys()
    )
    train_count = int(numbered.count() * train_share)
    return numbered.withColumn(
        "split_name", when(col("row_no") <= train_count, TRAIN).otherwise(TEST)
    )


def split_by_time(df: DataFrame, train_share: Fraction = TRAIN_SHARE) -> DataFrame:
    """Add ``split_name``, assigning the oldest rows to train and the newest to test. Undated rows sort last.

    Only the key columns are sorted, to find the last training row. The full rows are then compared with that cutoff
    without a shuffle.
    """
    sort_key = struct(*_chronological_sort_keys())
    cutoff = (
        filter_train_split(build_split_index(df, train_share))
        .agg(F.max(sort_key))
        .first()[0]
    )
    is_train = (
        sort_key <= struct(*(lit(cutoff[name]).alias(name) for name in cutoff.asDict()))
        if cutoff
        else lit(False)
    )
    return df.withColumn("split_name", when(is_train, TRAIN).otherwise(TEST))


def filter_train_split(split_df: DataFrame) -> DataFrame:
    return split_df.filter(col("split_name") == TRAIN)


def get_test_split(split_df: DataFrame) -> DataFrame:
    return split_df.filter(col("split_name") == TEST)


def balanced_weight(total_count: Column, class_count: Column) -> Column:
    """Return the sample weight that gives each class the same total weight, or null for an empty class."""
    return try_divide(total_count, class_count.cast("bigint") * len(LABELS))


def class_balance(split_df: DataFrame) -> DataFrame:
    """Return the row count, share and training weight of each class in each split, including empty ones."""

    def class_stats(split_name: str, label: int) -> Column:
        in_split = col("split_name") == split_name
        split_count = count_if(in_split)
        row_count = count_if(in_split & (col("label") == label))
        return struct(
            lit(split_name).alias("split_name"),
            lit(label).alias("label"),
            row_count.alias("row_count"),
            split_count.alias("split_rows"),
            try_divide(row_count, split_count).alias("class_share"),
            when(
                lit(split_name == TRAIN), balanced_weight(split_count, row_count)
            ).alias("class_weight"),
        )

    stats = array(
        *(
            class_stats(split_name, label)
            for split_name in (TRAIN, TEST)
            for label in LABELS
        )
    )
    return split_df.agg(stats.alias("cells")).select(inline("cells"))
