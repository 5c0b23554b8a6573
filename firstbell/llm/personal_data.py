"""Find personal data, and learn from the words around it where else identifiers stand. Built-in functions only.

Seed entities are validated emails, IP addresses, card and phone numbers, values assigned to a credential's name,
and any that the caller knows. Candidates and the lexical patterns around them form a bipartite graph, on which trust
flows back and forth (Agichtein and Gravano, 2000): a pattern is as good as the distinct values it surrounds, and a
value as good as the best pattern it stands in.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    decode,
    element_at,
    encode,
    exists,
    explode_outer,
    greatest,
    inline,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from firstbell.llm import identifiers
from firstbell.llm.arrays import let, cumulative_fold
from firstbell.llm.steps import (
    ROW_KEY,
    Materializer,
    select_keyed_texts,
    scratch_tables,
    join_results,
)
from firstbell.operators.joins import lookup_join
from firstbell.scratch import checkpoint

DISCOVERED_KIND = "identifier"
SPAN_KINDS = (*identifiers.PII_TYPES, DISCOVERED_KIND)

# Patterns that assign their slot to a credential.
_CREDENTIAL_PATTERN = (
    r"""(password|passwd|secret|token|api.?key)["']? ?[:=] ?["']?<ID>"""
)


class BootstrapConfig(NamedTuple):
    """How far trust spreads.

    A pattern's confidence is the summed trust of its distinct values over their number plus ``doubt``, so that a few
    lucky values prove nothing. Patterns of ``min_confidence`` or more extract. Scoring ends when an iteration adds no
    pattern, or after ``max_iterations``, which limits how far the meaning can drift from the seeds.
    """

    min_confidence: float = 0.7
    doubt: float = 2.0
    max_iterations: int = 3


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start`` and ``end`` of each find, in code points with the end excluded.

    Validated matches always have a span of their kind. Any other candidate has one of kind ``identifier`` if it stands
    in a confident pattern, or if its value is trusted, wherever it stands. ``seeds`` lists further known identifiers
    in a column ``value``. Spans are ordered by start, then as in ``SPAN_KINDS``; those of different kinds may overlap.

    A null or empty text has no spans. Copies of a text add no evidence, since values and contexts count once. Each row
    gets the spans of its own text, whether its id is null or repeated.
    """
    text = col("text")
    with scratch_tables(docs.sparkSession) as store:
        finds = identifiers.find_validated_spans(text).alias(
            "validated"
        ), identifiers.extract_candidates(text).alias("mentions")
        scanned = store(
            select_keyed_texts(docs)
            .filter(identifiers.may_contain_identifiers(text))
            .select(*ROW_KEY, *finds)
        )
        mentions = scanned.select(*ROW_KEY, inline("mentions")).withColumn(
            "context", xxhash64("patterns")
        )
        flagged = _flag_contexts(
            store(_build_context_graph(mentions, seeds)), settings, store
        )
        spans = checkpoint(
            _collect_spans(scanned, mentions.join(flagged, ["value", "context"]))
        )
    return join_results(docs, spans).withColumn("spans", coalesce("spans", array()))


def redact_spans(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind, as in ``[EMAIL]``. Overlapping spans give the first one's label."""

    def rebuild(wide: Column, covered: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            # With four bytes per code point, a cut need not count from the start of the text. The byte order mark
            # keeps the decoder from taking a leading character for one.
            cut = substring(wide, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(b"\x00\x00\xfe\xff"), cut), "UTF-32")

        def up_to(span: Column, index: Column) -> Column:
            label = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= covered[index],
                concat(between(covered[index], span["start"]), label),
            )

        return concat(
            array_join(transform(spans, up_to), ""),
            between(element_at(covered, -1), length(text)),
        )

    covered = cumulative_fold(spans["end"], greatest)
    rebuilt = let(
        encode(text, "UTF-32"),
        lambda wide: let(covered, lambda ends: rebuild(wide, ends)),
    )
    return when(size(spans) > 0, rebuilt).otherwise(text)


def _build_context_graph(mentions: DataFrame, seeds: DataFrame | None) -> DataFrame:
    """One row per ``value``, distinct ``context`` and ``pattern`` of it, which says whether the value is a ``seed``."""
    contexts = mentions.select("value", "context", "patterns").distinct()
    assigned = exists("patterns", lambda pattern: pattern.rlike(_CREDENTIAL_PATTERN))
    known = mentions.filter(
        assigned | identifiers.contains_validated_match(col("value"))
    ).select("value")
    if seeds is not None:
        known = known.union(seeds.select(col("value").cast("string")))
    marked = lookup_join(
        contexts, known.distinct().withColumn("seed", lit(True)), ["value"]
    )
    seed = col("seed").isNotNull().alias("seed")
    return marked.select(
        "value", "context", seed, explode_outer("patterns").alias("pattern")
    )


def _flag_contexts(
    graph: DataFrame, settings: BootstrapConfig, store: Materializer
) -> DataFrame:
    """Score patterns and values in turn, and return each ``value`` and ``context`` that is taken for an identifier."""
    edges = (
        graph.filter(col("pattern").isNotNull()).select("value", "pattern").distinct()
    )
    contexts = graph.select(
        "value", "context", "seed", lit(0.0).alias("confidence")
    ).distinct()
    pattern_count = 0
    for _ in range(settings.max_iterations):
        confidence = (F.sum("trust") / (count("*") + settings.doubt)).alias(
            "confidence"
        )
        patterns = (
            lookup_join(edges, _compute_trust(contexts, F.max), ["value"], "inner")
            .groupBy("pattern")
            .agg(confidence)
        )
        patterns = store(patterns.filter(col("confidence") >= settings.min_confidence))
        before = pattern_count
        pattern_count = patterns.count()
        if pattern_count == before:
            break
        best = coalesce(F.max("confidence"), lit(0.0)).alias("confidence")
        contexts = store(
            graph.join(patterns, "pattern", "left")
            .groupBy("value", "context", "seed")
            .agg(best)
        )
    # One confident context makes a value evidence, but it is taken out of all others only if most are confident.
    rated = lookup_join(contexts, _compute_trust(contexts, avg), ["value"], "inner")
    return rated.filter(
        greatest("confidence", "trust") >= settings.min_confidence
    ).select("value", "context")


def _compute_trust(
    contexts: DataFrame, aggregate: Callable[[Column], Column]
) -> DataFrame:
    """Seeds have full ``trust``; another value has an aggregate of the confidence of its contexts.

    It is held as a decimal, whose sums do not depend on the order of the rows.
    """
    trust = when(bool_or("seed"), 1).otherwise(
        aggregate(col("confidence").cast("decimal(7, 6)"))
    )
    return contexts.groupBy("value").agg(trust.cast("decimal(7, 6)").alias("trust"))


def _collect_spans(scanned: DataFrame, flagged: DataFrame) -> DataFrame:
    """Per row, its validated spans and those flagged mentions that are not one of them."""
    discovered = SPAN_KINDS.index(DISCOVERED_KIND)
    validated = scanned.select(*ROW_KEY, inline("validated"))
    both = validated.unionByName(
        flagged.select(*ROW_KEY, "start", lit(discovered).alias("kind"), "end")
    )
    places = (
        both.repartition(*ROW_KEY)
        .groupBy(*ROW_KEY, "start", "end")
        .agg(F.min("kind").alias("kind"))
    )

    def named(span: Column) -> Column:
        kind = lit(list(SPAN_KINDS))[span["kind"]]
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    ordered = sort_array(collect_list(struct("start", "kind", "end")))
    return places.groupBy(*ROW_KEY).agg(transform(ordered, named).alias("spans"))
