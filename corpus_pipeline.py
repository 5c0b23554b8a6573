"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Its result is written to Parquet and read back, so losing an
executor recomputes at most part of one stage, and each stage's output can be inspected afterwards.
"""

from pyspark.sql import DataFrame, SparkSession

from firstbell.files import HadoopPath
from firstbell.llm import stages
from firstbell.llm.steps import write_and_read
from firstbell.llm.tables import read_corpus_table
from firstbell.scratch import get_checkpoint_dir

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near_duplicates", stages.keep_one_of_each_class),
    ("decontamination", stages.drop_contaminated),
    ("personal_data", stages.redact_personal_data),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run every stage on the ``documents`` table in ``sf_dir`` and return the packed chunks with their IDs.

    Each stage writes to a new subdirectory of ``output_dir`` named after the stage. ``output_dir`` defaults to a new
    directory under the shared checkpoint directory.
    """
    base_dir = (
        HadoopPath(spark, output_dir)
        if output_dir
        else get_checkpoint_dir(spark).unused_child("corpus")
    )
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, sf_dir), base_dir / name)
    return docs
