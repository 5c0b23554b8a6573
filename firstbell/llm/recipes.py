"""Production settings shared by the jobs and the corpus pipeline."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32
from tokenizers import Tokenizer

from firstbell.llm.tables import read_corpus_table
from firstbell.llm.tokens import tokenize_into_pieces
from firstbell.llm.toxicity import ToxicityModel, fit_toxicity_model

TOXICITY_THRESHOLD = 0.5

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 0


def held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are excluded from training and used for evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~held_out())


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    return fit_toxicity_model(
        read_corpus_table(spark, data_dir, "documents"),
        read_training_labels(spark, data_dir),
    )


def build_token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces with an ``ids_crc32`` checksum. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    resolved_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not resolved_dir:
        raise FileNotFoundError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    tokenizer = Tokenizer.from_str(
        Path(resolved_dir, TOKENIZER_FILE).read_text(encoding="utf-8")
    )
    return tokenize_into_pieces(
        docs, tokenizer, end_id=EOS_TOKEN_ID, by_word=True
    ).withColumn("ids_crc32", crc32("ids"))
