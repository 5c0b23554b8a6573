"""Jobs that run each operator on a full table from a data directory and return a compact per-row report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
    when,
)

from firstbell.llm import recipes
from firstbell.llm.decontamination import find_contamination
from firstbell.llm.grading import fit_grade_model, grade_texts
from firstbell.llm.html_extraction import extract_text
from firstbell.llm.identifiers import PII_TYPES
from firstbell.llm.jaccard_join import near_duplicate_classes
from firstbell.llm.licenses import scan_licenses
from firstbell.llm.packing import pack_pieces
from firstbell.llm.personal_data import DISCOVERED_KIND, find_personal_data
from firstbell.llm.repetition import apply_repetition_rules
from firstbell.llm.substrings import remove_duplicate_substrings
from firstbell.llm.tables import read_corpus_table
from firstbell.llm.toxicity import score_toxicity

PLACEMENT_COLUMNS = (
    "doc_id",
    "piece",
    "start",
    "length",
    "ids_crc32",
    "sequence_id",
    "offset",
)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching license, its license category, and all licenses detected."""
    scanned_df = scan_licenses(_read_documents(spark, data_dir))
    return scanned_df.select(
        "doc_id",
        "license",
        "terms",
        "dice",
        array_join("matches.license", ",").alias("licenses"),
    )


def html_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's visible text, preserving paragraphs, lists and tables."""
    return extract_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "url", "title", "text"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by its toxic passages, using a model trained without the held-out labels."""
    return score_toxicity(
        _read_documents(spark, data_dir), recipes.train_toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        recipes.held_out().alias("held_out"),
        "score",
        (col("score") >= recipes.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("passages").cast("long").alias("n_passages"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a 10-gram from a benchmark item, and the number of items matched."""
    return find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into as few 2,048-token sequences as possible, splitting only documents over that length."""
    pieces_df = recipes.build_token_pieces(
        _read_documents(spark, data_dir), tokenizer_dir
    )
    return pack_pieces(pieces_df.drop("ids")).select(*PLACEMENT_COLUMNS)


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each document and mark those likely to be good-quality prose as ``kept``.

    Training labels are 0 for low quality, 1 for good quality but toxic, and 2 for good quality and non-toxic.
    """
    docs = _read_documents(spark, data_dir)
    grade = when(col("quality") == 0, 0).when(col("quality") == 1, 2 - col("toxic"))
    model = fit_grade_model(
        docs,
        recipes.read_training_labels(spark, data_dir).withColumn("grade", grade),
        grade_count=3,
    )
    graded_df = grade_texts(docs, model, min_grade=1)
    return graded_df.select(
        "doc_id",
        "kept",
        "expected_grade",
        "tail_probability",
        recipes.held_out().alias("held_out"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and hash the remaining words."""
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    deduplicated_df = remove_duplicate_substrings(_read_documents(spark, data_dir))
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect emails, IP addresses, card and phone numbers, and additional identifiers inferred from context."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(span_strings, ",")

    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PII_TYPES
        ),
        sha2(serialize_spans(filter_spans(*PII_TYPES)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
        size(filter_spans(DISCOVERED_KIND)).cast("long").alias("n_discovered"),
    )


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return near-duplicate clusters and link counts, using Jaccard similarity >= 0.8 on five-word shingles."""
    return near_duplicate_classes(_read_documents(spark, data_dir))


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's duplicate line and n-gram fractions, and whether it passes the repetition filters."""
    metrics_df = apply_repetition_rules(_read_documents(spark, data_dir)).drop("text")
    return metrics_df.select(
        *sorted(metrics_df.columns, key=lambda name: name.endswith("_share"))
    )
