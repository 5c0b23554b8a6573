"""Self-join documents on the Jaccard similarity of their word shingles and cluster the near-duplicates.

1. Documents with identical shingle sets are deduplicated.
2. Texts that share a MinHash signature band are candidate pairs. Their signatures are compared incrementally, and a
   pair is pruned as soon as it is unlikely to reach the threshold. No text has been shuffled at this point.
3. The remaining pairs are verified on their full shingle sets. Texts are partitioned into small blocks of likely
   matches, and each text is shuffled once to every block that holds any of its candidates.

Pairs are only generated within a task, which outputs link counts and a spanning forest. A large bucket or
neighbourhood is split into chunks of bounded size, and each pair of chunks, a *tile*, is an independent unit of work.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from firstbell.llm.batches import Columns, map_batches, map_texts
from firstbell.llm.components import connected_components
from firstbell.llm.large_buckets import (
    BUCKET_KEY,
    find_cliques,
    assign_chunks,
    without_loners,
)
from firstbell.llm.minhash import SimilarityConfig, intersection_sizes, shingle_sets
from firstbell.llm.steps import (
    ROW_KEY,
    Materializer,
    select_keyed_texts,
    scratch_tables,
    text_hash,
)
from firstbell.llm.words import lists_by_row, concat_ranges, slice_by_weight
from firstbell.operators.joins import lookup_join, maybe_among
from firstbell.operators.ordering import get_first_n_per_key
from firstbell.scratch import checkpoint

# Target number of texts per bucket chunk and per block. A long text counts once per _SHINGLES_PER_TEXT shingles.
TEXTS_PER_CHUNK = 500
_SHINGLES_PER_TEXT = 500

# Up to this many chunks, comparing a bucket's signatures is cheaper than the extra passes needed to prune it.
_MAX_SMALL_BUCKET_CHUNKS = 8

# A neighbourhood that would fill few blocks is split into up to this many smaller ones to increase parallelism.
_SPREAD_BLOCKS = 32
_MIN_BLOCK_TEXTS = 64

_MAX_PAIRS = 250_000


def near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    count_links: bool = True,
    part_texts: int = TEXTS_PER_CHUNK,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``class_id`` and ``n_links``, the number of its near-duplicates.

    A class is a connected component of the similarity graph, identified by its smallest id. Words are split on ASCII
    whitespace and lowercased. Every link is verified; see ``SimilarityConfig`` for the false negative rate. Exact and
    very close duplicates take linear time. Less similar duplicates are compared pairwise across many tasks. If
    ``count_links`` is false, ``n_links`` is omitted and all duplicates similar to one common text take linear time.

    A text shorter than a shingle is linked only to texts with the same words; null and empty texts are duplicates of
    each other. Rows with a null id are dropped. Rows are deduplicated by id, keeping the text with the smallest hash.
    Other columns are ignored.
    """
    texts = select_keyed_texts(docs).filter(col("doc_id").isNotNull())
    with scratch_tables(docs.sparkSession) as materialize:
        schema = "doc_id long, text_hash long, digest binary, size long, signature array<long>"
        sketches = map_texts(
            texts, partial(_compute_sketches, similarity=similarity), schema
        )
        sketches = materialize(get_first_n_per_key(sketches, ["doc_id"], ["text_hash"]))
        representative = F.min(
            struct("doc_id", "text_hash", "size", "signature")
        ).alias("first")
        unique_sketches = sketches.groupBy("digest").agg(
            representative, count("*").alias("copies")
        )
        unique_sketches = materialize(
            unique_sketches.select("digest", "first.*", "copies")
        )

        members = _bucket_members(unique_sketches, materialize)
        chunks, cliques = _chunk_buckets(
            members,
            unique_sketches,
            texts,
            similarity,
            count_links,
            part_texts,
            materialize,
        )
        block_assignments = materialize(
            _assign_blocks(unique_sketches, members, part_texts).join(
                cliques, "doc_id", "left"
            )
        )
        candidates = materialize(
            _find_candidate_blocks(chunks, block_assignments, similarity)
        )
        verified_links = _compute_links(
            maybe_among(texts, candidates, ["doc_id"]).join(candidates, list(ROW_KEY)),
            similarity,
        )
        classes = _assign_classes(
            unique_sketches,
            materialize(
                verified_links.unionByName(_compute_clique_links(block_assignments))
            ),
            materialize,
        )
        doc_classes = sketches.join(classes, "digest").select(
            "doc_id", "class_id", "n_links"
        )
        return checkpoint(doc_classes if count_links else doc_classes.drop("n_links"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per class, the one with the smallest id, with all its columns. Rows with a null id are all kept."""
    classes = near_duplicate_classes(docs, similarity, count_links=False)
    packed_rows = docs.select("doc_id", text_hash(), struct("*").alias("row"))
    representatives = packed_rows.join(
        classes.filter(col("doc_id") == col("class_id")), "doc_id", "left_semi"
    )
    deduplicated = get_first_n_per_key(
        representatives, ["doc_id"], ["text_hash"]
    ).select("row.*")
    return deduplicated.union(docs.filter(col("doc_id").isNull()))


def _compute_sketches(batch: pa.RecordBatch, similarity: SimilarityConfig) -> Columns:
    doc_shingles = shingle_sets(batch["text"], similarity.shingle_words)
    band_keys = similarity.signatures(doc_shingles).ravel()
    return {
        "doc_id": batch["doc_id"],
        "text_hash": batch["text_hash"],
        "digest": [xxhash.xxh3_128_digest(shingles) for shingles in doc_shingles],
        "size": [len(shingles) for shingles in doc_shingles],
        "signature": lists_by_row(
            band_keys, np.arange(len(band_keys)) // similarity.bands, len(doc_shingles)
        ),
    }


def _bucket_members(unique_sketches: DataFrame, materialize: Materializer) -> DataFrame:
    """Return one row per text and shared LSH bucket, with the bucket's size (``texts``) and minimum id (``leader``)."""
    entries = unique_sketches.select(
        "doc_id", posexplode("signature").alias(*BUCKET_KEY)
    )
    buckets = entries.groupBy(*BUCKET_KEY).agg(
        count("*").alias("texts"), F.min("doc_id").alias("leader")
    )
    shared_buckets = materialize(buckets.filter(col("texts") > 1))
    return materialize(
        maybe_among(entries, shared_buckets, BUCKET_KEY).join(
            shared_buckets, BUCKET_KEY
        )
    )


def _chunk_buckets(
    members: DataFrame,
    unique_sketches: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    count_links: bool,
    part_texts: int,
    materialize: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Return members with their chunk (``side``) and number of chunks to compare (``meet``), and large-bucket cliques."""
    num_chunks = ceil(col("texts") / part_texts)
    chunk_columns = (
        *BUCKET_KEY,
        "doc_id",
        pmod(xxhash64("doc_id"), num_chunks).alias("side"),
        num_chunks.alias("meet"),
    )
    large_bucket_members = members.filter(num_chunks > _MAX_SMALL_BUCKET_CHUNKS).select(
        *BUCKET_KEY, "doc_id"
    )
    if not large_bucket_members.count():
        return members.select(*chunk_columns), members.selectExpr(
            "doc_id", "doc_id AS clique"
        ).limit(0)
    remaining = materialize(
        without_loners(large_bucket_members, unique_sketches, similarity)
    )
    cliques = materialize(
        find_cliques(remaining, texts, similarity, count_links, materialize)
    )
    # Duplicates edited at the same position also fill smaller buckets, where their clique saves comparisons too.
    multi_chunk = remaining.unionByName(
        members.filter(num_chunks.between(2, _MAX_SMALL_BUCKET_CHUNKS)).select(
            *remaining.columns
        )
    )
    multi_chunk = assign_chunks(
        materialize(multi_chunk.join(cliques, "doc_id", "left")), part_texts
    )
    return (
        members.filter(num_chunks == 1).select(*chunk_columns).unionByName(multi_chunk),
        cliques,
    )


def _find_candidate_blocks(
    chunks: DataFrame, block_assignments: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the texts that have candidates after pruning, with their own ``block`` and their candidates' ``blocks``."""
    tile_rows = chunks.filter(col("meet") > 0).join(block_assignments, "doc_id")
    tile_rows = tile_rows.withColumn(
        "other", explode(sequence(lit(0), col("meet") - 1))
    )
    tiles = _build_tiles(
        tile_rows, BUCKET_KEY, struct("side", "doc_id", "clique", "signature", "block")
    )
    candidates = map_batches(
        tiles,
        partial(_prune_candidates, similarity=similarity),
        "doc_id long, blocks array<long>",
    )
    target_blocks = candidates.groupBy("doc_id").agg(
        array_distinct(flatten(collect_set("blocks"))).alias("blocks")
    )
    return block_assignments.join(target_blocks, "doc_id")


def _assign_blocks(
    unique_sketches: DataFrame, members: DataFrame, part_texts: int
) -> DataFrame:
    """Assign texts with the same smallest candidate id to one ``block``, or to several if their size requires it.

    The resulting links do not depend on the partitioning. This scheme only keeps most of them within a single block.
    """
    with_leader = unique_sketches.join(
        members.groupBy("doc_id").agg(F.min("leader").alias("leader")), "doc_id"
    )
    blocks_for_size = F.sum(greatest("size", lit(_SHINGLES_PER_TEXT))) / (
        part_texts * _SHINGLES_PER_TEXT
    )
    blocks_for_parallelism = least(count("*") / _MIN_BLOCK_TEXTS, lit(_SPREAD_BLOCKS))
    block_counts = with_leader.groupBy("leader").agg(
        ceil(greatest(blocks_for_size, blocks_for_parallelism)).alias("parts")
    )
    block = xxhash64("leader", pmod(xxhash64("doc_id"), "parts")).alias("block")
    return lookup_join(with_leader, block_counts, ["leader"], "inner").select(
        *ROW_KEY, "signature", "copies", block
    )


def _compute_links(candidates: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return, per tile and linked text (``node``), its link count (``links``) and smallest reachable id (``parent``)."""
    tile_rows = candidates.select(
        "*", col("block").alias("side"), explode("blocks").alias("other")
    )
    tiles = _build_tiles(
        tile_rows, [], struct("side", "doc_id", "clique", "signature", "copies", "text")
    )
    return map_batches(
        tiles,
        partial(_verify_tiles, similarity=similarity),
        "node long, parent long, links long",
    )


def _compute_clique_links(block_assignments: DataFrame) -> DataFrame:
    """Return ``node``, ``parent`` and ``links`` for the pairs within cliques, which tile verification skips."""
    clique_members = block_assignments.filter(col("clique").isNotNull())
    totals = clique_members.groupBy("clique").agg(
        F.min("doc_id").alias("parent"), F.sum("copies").alias("total")
    )
    return lookup_join(clique_members, totals, ["clique"], "inner").selectExpr(
        "doc_id AS node", "parent", "total - copies AS links"
    )


def _assign_classes(
    unique_sketches: DataFrame, links: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return the ``class_id`` and ``n_links`` shared by all exact duplicates of a text, keyed by ``digest``."""
    roots = connected_components(links.filter(col("parent") < col("node")), materialize)
    grouped_by_doc = (
        links.drop("parent")
        .unionByName(roots, allowMissingColumns=True)
        .groupBy(col("node").alias("doc_id"))
    )
    link_stats = grouped_by_doc.agg(
        F.sum("links").alias("links"), F.min("parent").alias("root")
    )
    return unique_sketches.join(link_stats, "doc_id", "left").select(
        "digest",
        coalesce("root", "doc_id").alias("class_id"),
        (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
    )


def _build_tiles(tile_rows: DataFrame, group: list[str], member: Column) -> DataFrame:
    """Return one row per chunk pair to compare, with ``members`` sorted by ``side``. A chunk may pair with itself."""
    tile_keys = {"lower": least("side", "other"), "upper": greatest("side", "other")}
    partitioned = (
        tile_rows.withColumns(tile_keys)
        .select(*group, *tile_keys, member.alias("member"))
        .repartition(*group, *tile_keys)
    )
    return partitioned.groupBy(*group, *tile_keys).agg(
        sort_array(collect_list("member")).alias("members")
    )


def _iter_candidate_pairs(
    tiles: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of pairs across each tile's two chunks, or within its only chunk, skipping same-clique pairs."""
    members = tiles["members"].flatten()
    sizes = tiles["members"].value_lengths().to_numpy()
    tile_indices = np.repeat(np.arange(len(sizes)), sizes)
    ends = np.repeat(np.cumsum(sizes), sizes)
    chunk_ids = members.field("side").to_numpy()
    positions = np.arange(len(members))
    cliques = (
        members.field("clique").dictionary_encode().indices.fill_null(-1).to_numpy()
    )
    in_lower, in_upper = (
        chunk_ids == tiles[name].to_numpy()[tile_indices] for name in ("lower", "upper")
    )
    upper_sizes = np.bincount(tile_indices[in_upper], minlength=len(sizes))[
        tile_indices
    ]
    pair_counts = np.where(in_lower, np.minimum(upper_sizes, ends - positions - 1), 0)
    for batch in slice_by_weight(pair_counts, _MAX_PAIRS):
        left = np.repeat(positions[batch], pair_counts[batch])
        right = concat_ranges(ends[batch] - pair_counts[batch], pair_counts[batch])
        needs_comparison = (cliques[left] != cliques[right]) | (cliques[left] < 0)
        yield left[needs_comparison], right[needs_comparison]


def _signature_matrix(members: pa.StructArray) -> np.ndarray:
    return members.field("signature").flatten().to_numpy().reshape(len(members), -1)


def _prune_candidates(
    tiles: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[Columns]:
    members = tiles["members"].flatten()
    signatures = _signature_matrix(members)
    bands = np.repeat(tiles["band"], tiles["members"].value_lengths())
    ids, id_codes = np.unique(members.field("doc_id"), return_inverse=True)
    blocks, block_codes = np.unique(members.field("block"), return_inverse=True)
    for left, right in _iter_candidate_pairs(tiles):
        # Deduplicate pairs that collide in several bands by comparing them only in the first.
        for band in range(bands.max()):
            keep_mask = (bands[left] <= band) | (
                signatures[left, band] != signatures[right, band]
            )
            left, right = left[keep_mask], right[keep_mask]
        left, right = similarity.promising(signatures, left, right)
        doc_block_keys = np.unique(
            id_codes[np.append(left, right)] << 32 | block_codes[np.append(right, left)]
        )
        candidate_codes, rows = np.unique(doc_block_keys >> 32, return_inverse=True)
        yield {
            "doc_id": ids[candidate_codes],
            "blocks": lists_by_row(
                blocks[doc_block_keys & 0xFFFFFFFF], rows, len(candidate_codes)
            ),
        }


def _verify_tiles(
    tiles: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[Columns]:
    results = [
        _verify_tile(tiles.slice(index, 1), similarity) for index in range(len(tiles))
    ]
    yield dict(zip(("node", "parent", "links"), np.concatenate(results, axis=1)))


def _verify_tile(tile: pa.RecordBatch, similarity: SimilarityConfig) -> np.ndarray:
    members = tile["members"].flatten()
    ids = members.field("doc_id").to_numpy()
    copy_counts = members.field("copies").to_numpy()
    signatures = _signature_matrix(members)
    left, right = np.concatenate(
        [
            similarity.promising(signatures, *pairs)
            for pairs in _iter_candidate_pairs(tile)
        ],
        axis=1,
    )

    doc_shingles = shingle_sets(members.field("text"), similarity.shingle_words)
    sizes = np.array([len(shingles) for shingles in doc_shingles])
    overlaps = intersection_sizes(doc_shingles, left, right)
    is_similar = (
        overlaps / (sizes[left] + sizes[right] - overlaps) >= similarity.threshold
    )
    nodes = np.append(left[is_similar], right[is_similar])
    neighbours = np.append(right[is_similar], left[is_similar])

    parents = ids.copy()
    while (parents[nodes] != parents[neighbours]).any():
        np.minimum.at(parents, nodes, parents[neighbours])
    link_counts = np.bincount(nodes, copy_counts[neighbours], len(ids)).astype(np.int64)
    return np.stack([ids, parents, link_counts])[:, link_counts > 0]
