"""Pipeline stages that run the operators and apply their results. Each takes ``(spark, docs, data_dir)``.

Every stage except ``pack_sequences`` returns exactly the columns of ``docs``, whatever they are named. ``data_dir``
holds the labelled examples and the benchmark. Null texts stay null and are treated as empty, and empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from firstbell.llm import recipes
from firstbell.llm.decontamination import find_contamination
from firstbell.llm.jaccard_join import drop_near_duplicates
from firstbell.llm.jobs import PLACEMENT_COLUMNS
from firstbell.llm.packing import pack_pieces
from firstbell.llm.personal_data import find_personal_data, redact_spans
from firstbell.llm.tables import read_corpus_table
from firstbell.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows classified as toxic. Ids are ignored, so duplicate rows are all kept or all dropped."""
    scored_df = score_toxicity(
        _nest_columns(docs), recipes.train_toxicity_model(spark, data_dir)
    )
    return _unnest_columns(
        scored_df.filter(col("score") < recipes.TOXICITY_THRESHOLD), docs
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, by smallest id. Empty texts form one cluster; null ids are kept."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows that overlap the benchmark. Ids are ignored, so duplicate rows are all kept or all dropped."""
    flagged_df = find_contamination(
        _nest_columns(docs), read_corpus_table(spark, data_dir, "benchmark")
    )
    return _unnest_columns(flagged_df.filter(~col("contaminated")), docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``. Keeps all rows and updates ``n_chars`` for redacted texts."""
    redacted_df = find_personal_data(_nest_columns(docs)).withColumn(
        "text", redact_spans(col("text"), col("spans"))
    )
    if "n_chars" in docs.columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(size("spans") > 0, text_length).otherwise(col("row.n_chars"))
        redacted_df = redacted_df.withColumn(
            "row", col("row").withField("n_chars", n_chars)
        )
    return _unnest_columns(redacted_df, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack every row, regardless of id, and return each piece's placement and token ``ids``."""
    return pack_pieces(recipes.build_token_pieces(docs)).select(
        *PLACEMENT_COLUMNS, "ids"
    )


def _nest_columns(docs: DataFrame) -> DataFrame:
    """Nest all columns except ``text`` in a struct so that an operator's output columns cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").alias("row")).withColumn(
        "row", col("row").dropFields("text")
    )


def _unnest_columns(nested_df: DataFrame, original_df: DataFrame) -> DataFrame:
    columns = (
        col("text") if name.lower() == "text" else col("row")[name]
        for name in original_df.columns
    )
    return nested_df.select(*columns).toDF(*original_df.columns)
