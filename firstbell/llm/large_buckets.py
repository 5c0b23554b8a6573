"""Avoid quadratic cost on large LSH buckets in the similarity join.

Bucket skew has two causes. Shared boilerplate groups *isolated* documents that have nothing else in common. A page
copied with small edits forms a *clique*, in which every pair of documents is similar. Both cases are detected in
linear time. The remaining members are split into chunks of bounded size.

When links are not counted, only connectivity matters, so all documents similar to one leader are treated as a clique.
"""

from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    pmod,
    posexplode,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from firstbell.llm.batches import Columns, map_batches, with_text_columns
from firstbell.llm.minhash import SimilarityConfig, shingle_sets
from firstbell.llm.steps import Materializer
from firstbell.operators.joins import lookup_join, maybe_among
from firstbell.operators.ordering import get_first_n_per_key

BUCKET_KEY = ["band", "key"]

# Number of documents sampled to compute a centroid. A poor centroid affects performance but not results.
_CENTROID_SAMPLE_SIZE = 15

_EPSILON = 1e-9


def without_loners(
    members: DataFrame, signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop a document, pruning all its pairs, if too few of its MinHash values match those of *any* other member.

    Values are compared two at a time because single values collide by chance among so many members.
    """
    key_halves = transform(
        "signature", lambda key: array(shiftright(key, 32), key.bitwiseAND(0xFFFFFFFF))
    )
    values_df = signatures.join(members, "doc_id", "left_semi").select(
        "doc_id", posexplode(flatten(key_halves))
    )
    value_counts_df = values_df.groupBy("pos", "col").agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("doc_id")
    )
    unmatched_df = value_counts_df.filter(col("holders") == 1).groupBy("doc_id").count()
    num_compared = 2 * similarity.bands
    max_unmatched = num_compared - replace(
        similarity, threshold=similarity.threshold**2
    ).matches_needed(num_compared)
    return members.join(
        unmatched_df.filter(col("count") > max_unmatched), "doc_id", "left_anti"
    )


def find_cliques(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    count_links: bool,
    store: Materializer,
) -> DataFrame:
    """Return ``doc_id`` and ``clique`` for members close enough to a centroid to skip pairwise comparison.

    The centroid contains the shingles found in most of a group's sampled documents, so it reconstructs the original
    page even if only edited copies remain. Jaccard distance satisfies the triangle inequality, so documents within half
    the maximum distance of the centroid are guaranteed to be similar to each other. Without ``count_links``, the
    centroid is the most central document and the full distance is allowed.
    """
    sample_size, min_jaccard = (
        (_CENTROID_SAMPLE_SIZE, (1 + similarity.threshold) / 2 + _EPSILON)
        if count_links
        else (1, similarity.threshold)
    )
    assignments_df = store(_assign_clique_leaders(members, store))
    member_texts_df = store(
        get_first_n_per_key(
            maybe_among(texts, assignments_df, ["doc_id"]).join(
                assignments_df, "doc_id"
            ),
            ["doc_id"],
            ["text_hash"],
        )
    )

    # Take the leader first and sample the rest by hash, since the most central copies tend to be edited in the same place.
    sample_df = get_first_n_per_key(
        member_texts_df,
        ["clique"],
        [col("doc_id") != col("clique"), xxhash64("doc_id")],
        sample_size,
    )
    sample_texts_df = sample_df.groupBy("clique").agg(
        collect_list(coalesce("text", lit(""))).alias("texts")
    )
    centroids_df = store(
        map_batches(
            sample_texts_df,
            partial(_compute_centroids, similarity=similarity),
            "clique long, centre binary",
        )
    )
    joined_df = lookup_join(member_texts_df, centroids_df, ["clique"], "inner")
    scored_df = with_text_columns(
        joined_df,
        partial(_jaccard_to_centroids, similarity=similarity),
        "jaccard double",
        "text",
        "centre",
    )
    return scored_df.filter(col("jaccard") >= min_jaccard).select("doc_id", "clique")


def assign_chunks(members: DataFrame, chunk_size: int) -> DataFrame:
    """Assign each member a chunk index (``side``) and the number of chunks, from 0, to compare it with (``meet``).

    The chunks of a bucket's largest ``clique`` are numbered last and are not compared with each other.
    """
    clique_sizes_df = members.groupBy(*BUCKET_KEY, "clique").count()
    largest_clique = F.max(
        when(col("clique").isNotNull(), struct("count", "clique"))
    ).alias("largest")
    with_sizes_df = lookup_join(
        members,
        clique_sizes_df.groupBy(*BUCKET_KEY).agg(
            F.sum("count").alias("size"), largest_clique
        ),
        BUCKET_KEY,
        "inner",
    )

    in_largest_clique = col("clique") == col("largest.clique")
    clique_size = coalesce("largest.count", lit(0))
    num_clique_chunks, num_other_chunks = (
        ceil(count / chunk_size) for count in (clique_size, col("size") - clique_size)
    )
    doc_hash = xxhash64("doc_id")
    return with_sizes_df.select(
        *BUCKET_KEY,
        "doc_id",
        when(in_largest_clique, num_other_chunks + pmod(doc_hash, num_clique_chunks))
        .otherwise(pmod(doc_hash, num_other_chunks))
        .alias("side"),
        when(in_largest_clique, num_other_chunks)
        .otherwise(num_other_chunks + num_clique_chunks)
        .alias("meet"),
    )


def _assign_clique_leaders(members: DataFrame, store: Materializer) -> DataFrame:
    """Set each document's ``clique`` to the most central document in its buckets, ranked by total bucket size."""
    with_sizes_df = lookup_join(
        members, members.groupBy(*BUCKET_KEY).count(), BUCKET_KEY, "inner"
    )
    centrality_df = store(
        with_sizes_df.groupBy("doc_id").agg(F.sum("count").alias("centrality"))
    )
    leaders_df = (
        members.join(centrality_df, "doc_id")
        .groupBy(*BUCKET_KEY)
        .agg(F.max(struct("centrality", "doc_id")).alias("best"))
    )
    return (
        lookup_join(members, leaders_df, BUCKET_KEY, "inner")
        .groupBy("doc_id")
        .agg(F.max("best")["doc_id"].alias("clique"))
    )


def _compute_centroids(
    panels: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[Columns]:
    """Yield each row's centroid: the hashes of shingles found in more than half of its ``texts``, as bytes."""
    for clique, texts in zip(panels["clique"].to_pylist(), panels["texts"]):
        sets = shingle_sets(texts.values, similarity.shingle_words)
        shingles, doc_freqs = np.unique(np.concatenate(sets), return_counts=True)
        yield {
            "clique": [clique],
            "centre": [shingles[2 * doc_freqs > len(sets)].tobytes()],
        }


def _jaccard_to_centroids(
    texts: pa.Array, centres: pa.Array, similarity: SimilarityConfig
) -> Columns:
    scores = []
    for shingles, centroid_bytes in zip(
        shingle_sets(texts, similarity.shingle_words), centres
    ):
        centroid = np.frombuffer(centroid_bytes.as_py(), np.uint64)
        intersection_size = len(np.intersect1d(shingles, centroid, assume_unique=True))
        scores.append(
            intersection_size / (len(shingles) + len(centroid) - intersection_size)
        )
    return {"jaccard": scores}
