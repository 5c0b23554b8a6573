"""Reconcile stored first-day gains with the second source, which identifies companies by name and year only."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    greatest,
    length,
    levenshtein,
    lit,
    min_by,
    overlay,
    sequence,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from firstbell.functions.numbers import percent_number
from firstbell.functions.text import company_key, company_stem
from firstbell.operators.joins import lookup_join
from firstbell.operators.ordering import get_first_n_per_key
from firstbell.operators.populations import filter_labelled
from firstbell.operators.rows import nans_to_nulls, with_column_evaluated_once
from firstbell.scratch import checkpoint

# The source pages report gains to two decimal places.
GAIN_TOLERANCE = 0.006

# In a name this short, a single edit may well mean a different company, so a match needs additional evidence.
SHORT_STEM_LENGTH = 5


def _match_status() -> Column:
    difference = F.abs(col("page_gain") - col("day_gain"))
    return (
        when(col("issue_seq").isNull(), "unmatched")
        .when(difference.isNull(), "no_figure")
        .when(difference <= GAIN_TOLERANCE, "agrees")
        .otherwise("differs")
        .alias("verdict")
    )


def _join_on_year_and_name(performance: DataFrame, offerings: DataFrame) -> DataFrame:
    candidates_df = (
        with_column_evaluated_once(
            filter_labelled(offerings), "name_key", company_key(col("company_name"))
        )
        .groupBy(col("ipo_year").alias("page_year"), "name_key")
        .agg(
            F.min("issue_seq").alias("issue_seq"),
            min_by("day_gain", "issue_seq").alias("day_gain"),
        )
    )
    reported_df = performance.withColumns(
        {
            "name_key": company_key(col("company")),
            "page_gain": percent_number(col("listing_gain_text")),
        }
    )
    return lookup_join(reported_df, candidates_df, ["page_year", "name_key"])


def cross_check_gains(performance: DataFrame, offerings: DataFrame) -> DataFrame:
    """Join each page row to the earliest offering of the same year and name that has a gain, and add ``verdict``."""
    joined_df = _join_on_year_and_name(performance, offerings)
    return joined_df.select(
        "page_id", "row_pos", "page_gain", "issue_seq", "day_gain", _match_status()
    )


def fuzzy_match_companies(performance: DataFrame, offerings: DataFrame) -> DataFrame:
    """Fuzzy-match the page rows that :func:`cross_check_gains` leaves unmatched to offerings of the same year.

    Names match if their stems are equal or one typo apart. The closest name is chosen, so a company that is
    stored under its exact name but has no gain yet is not matched to a similar name. ``verdict`` compares the
    two gains, which is independent evidence for or against a match. A short name with a typo matches only if
    there is no other candidate and the gains agree.
    """
    unmatched_df = checkpoint(
        _join_on_year_and_name(performance, offerings)
        .filter(col("issue_seq").isNull())
        .select(
            "page_id",
            "row_pos",
            "page_year",
            "company",
            "page_gain",
            company_stem(col("company")).alias("stem"),
        )
    )
    stemmed_df = nans_to_nulls(offerings).select(
        col("ipo_year").alias("page_year"),
        company_stem(col("company_name")).alias("stored_stem"),
        "issue_seq",
        "company_name",
        "day_gain",
    )
    dedup_order = (col("day_gain").isNull(), "issue_seq")
    stored_df = checkpoint(
        get_first_n_per_key(stemmed_df, ["page_year", "stored_stem"], dedup_order)
    )
    candidates_df = _match_within_one_edit(
        unmatched_df.select("page_year", "stem").distinct(), stored_df
    )
    stem_window = Window.partitionBy("page_year", "stem")
    is_unique = F.min("stored_stem").over(stem_window) == F.max("stored_stem").over(
        stem_window
    )
    match_order = ("edit_distance", *dedup_order)
    closest_df = get_first_n_per_key(
        candidates_df.withColumn("is_unique", is_unique),
        ["page_year", "stem"],
        match_order,
    )

    stem_length = greatest(length("stem"), length("stored_stem"))
    is_strong_match = (col("edit_distance") == 0) | (stem_length > SHORT_STEM_LENGTH)
    is_confirmed = col("is_unique") & (_match_status() == "agrees")
    matches_df = lookup_join(
        unmatched_df, closest_df, ["page_year", "stem"], "inner"
    ).filter(is_strong_match | is_confirmed)
    fuzzy_matches_df = matches_df.filter(
        company_key(col("company")) != company_key(col("company_name"))
    )
    comparison_columns = ("edit_distance", "page_gain", "day_gain", _match_status())
    return fuzzy_matches_df.select(
        "page_id",
        "row_pos",
        "company",
        "issue_seq",
        "company_name",
        *comparison_columns
    )


def _match_within_one_edit(query_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Pair distinct stems of the same year that differ by at most one inserted, deleted, replaced or moved character.

    Two such stems become equal after deleting at most one character from each, so the deletion variants serve as
    equi-join keys. This bounds skew: no variant is shared by more stems than there are ways to insert one
    character into it.
    """

    def explode_variants(df: DataFrame, column: str) -> DataFrame:
        stem = col(column)
        positions = sequence(lit(1), length(stem) + 1)
        hashes = transform(
            positions, lambda position: xxhash64(overlay(stem, lit(""), position, 1))
        )
        return df.select(
            "page_year", column, explode(array_distinct(hashes)).alias("form")
        )

    pairs_df = (
        explode_variants(query_df, "stem")
        .join(explode_variants(stored_df, "stored_stem"), ["page_year", "form"])
        .drop("form")
    )
    scored_df = pairs_df.withColumn(
        "edit_distance", levenshtein("stem", "stored_stem", 2)
    )
    is_anagram = sort_array(split("stem", "")) == sort_array(split("stored_stem", ""))
    matches_df = scored_df.filter((col("edit_distance") <= 1) | is_anagram)
    return matches_df.join(stored_df, ["page_year", "stored_stem"])
