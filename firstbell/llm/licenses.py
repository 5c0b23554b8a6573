"""Detect license statements by the Dice coefficient of their word bigrams, using only built-in Spark expressions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    element_at,
    expr,
    get,
    inline,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from firstbell.llm.arrays import nested_literal, let
from firstbell.llm.license_templates import TEMPLATES, LicenseTemplate
from firstbell.llm.steps import temp_column_name

MIN_DICE = 0.85

# Templates are embedded in the query plan as a literal, so their total size is capped.
MAX_TEMPLATE_CHARS = 1 << 20

# Sentences end at terminal punctuation or a line break. In hard-wrapped text, only a line with no words counts as a
# break. Both splits are tried.
_SENTENCE_ENDS = (r"[.!?]\s|\n", r"[.!?]\s|\n[^\p{L}\p{N}\n]*+\n")

_EPSILON = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Match each document's sentences and full text against the license templates, without a shuffle or join.

    Passages are lowercased and split into alphanumeric tokens, so case, punctuation, comment markers and line wrapping
    are ignored. A passage matches the template whose word bigram set has the highest Dice coefficient, provided it is
    at least ``min_dice``. Two size-based filters skip most comparisons without losing any matches.

    Adds ``matches`` (the best match per detected license, best first) and the ``license``, ``terms`` and ``dice`` of
    the top match. Ties are broken by template size, then license name, both descending. Unmatched text, including null
    or empty text, gets an empty ``matches`` array and nulls. Rows are scanned independently, regardless of ID.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must lie in (0, 1]")
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates exceed {MAX_TEMPLATE_CHARS} characters; scan for them in several calls"
        )
    template_rows = _prepare_templates(docs.sparkSession, templates)
    template_array = nested_literal(
        template_rows,
        "array<struct<license: string, terms: string, bigrams: array<string>>>",
    )
    # Dice >= t requires an overlap of at least t / (2 - t) times the size of either set.
    min_overlap_ratio = min_dice / (2 - min_dice) - _EPSILON

    text = coalesce(col("text"), lit(""))
    bigrams_col = temp_column_name()
    passages = array_distinct(
        concat(array(text), *(split(text, delimiter) for delimiter in _SENTENCE_ENDS))
    )
    # Bigrams contain only letters, digits and a space, so they need no SQL escaping.
    vocabulary_sql = ", ".join(
        f"'{bigram}'"
        for bigram in sorted(
            {"", *(b for row in template_rows for b in row["bigrams"])}
        )
    )
    candidates = expr(
        f"filter({bigrams_col}, p -> size(filter(p, b -> b IN ({vocabulary_sql}))) > {min_overlap_ratio}D * size(p))"
    )
    best_matches = transform(
        candidates,
        lambda passage: _best_match(passage, template_array, min_overlap_ratio),
    )
    matches = let(
        sort_array(
            F.filter(best_matches, lambda match: match["dice"] >= min_dice), asc=False
        ),
        _first_match_per_license,
    )

    scanned_df = (
        docs.withColumn(bigrams_col, transform(passages, _bigrams))
        .withColumn("matches", matches)
        .drop(bigrams_col)
    )
    return scanned_df.withColumns(
        {name: get("matches", 0)[name] for name in ("license", "terms", "dice")}
    )


def _prepare_templates(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> list[dict]:
    """Return the templates with their bigrams, computed by the same expression used for documents."""
    schema = "array<struct<license: string, terms: string, text: string>>"
    templates_df = spark.sql("SELECT 1").select(
        inline(nested_literal([template._asdict() for template in templates], schema))
    )
    return [
        row.asDict()
        for row in templates_df.select(
            "license", "terms", _bigrams(col("text")).alias("bigrams")
        ).collect()
    ]


def _bigrams(passage: Column) -> Column:
    normalized_text = replace(lower(passage), lit("licence"), lit("license"))

    def build_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, size(words))
        return array_distinct(
            transform(
                next_words, lambda word, index: concat(words[index], lit(" "), word)
            )
        )

    return let(
        regexp_extract_all(normalized_text, lit(r"[\p{L}\p{N}]+"), 0), build_bigrams
    )


def _best_match(
    passage: Column, template_array: Column, min_overlap_ratio: float
) -> Column:
    """Return the highest-scoring template that passes the size filter, or null if none does."""
    passage_size = size(passage)

    def score_template(template: Column) -> Column:
        template_size = size(template["bigrams"])
        dice = (
            2
            * size(array_intersect(passage, template["bigrams"]))
            / (passage_size + template_size)
        )
        fields = (template[name].alias(name) for name in ("license", "terms"))
        return struct(dice.alias("dice"), template_size.alias("template_size"), *fields)

    candidates = F.filter(
        template_array,
        lambda template: size(template["bigrams"]).between(
            passage_size * min_overlap_ratio, passage_size / min_overlap_ratio
        ),
    )
    return array_max(transform(candidates, score_template))


def _first_match_per_license(matches: Column) -> Column:
    def get_first_match(license_id: Column) -> Column:
        return element_at(
            matches, array_position(matches["license"], license_id).cast("int")
        ).dropFields("template_size")

    return transform(array_distinct(matches["license"]), get_first_match)
