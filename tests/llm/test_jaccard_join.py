"""Test the Jaccard similarity join against an all-pairs reference."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat_ws, lit

from firstbell.llm import jaccard_join, jobs
from firstbell.llm.components import connected_components
from firstbell.llm.jaccard_join import drop_near_duplicates, near_duplicate_classes
from firstbell.llm.minhash import SimilarityConfig, shingle_sets
from firstbell.llm.steps import scratch_tables
from tests.llm.support import (
    assert_columns_unchanged,
    collect_sorted_by_id,
    create_documents_df,
    generate_words,
    split_on_whitespace,
    table,
    join_words,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, load


def joined(
    rows: list[tuple], threshold: float = 0.8, shingle_size: int = 5
) -> list[tuple[int, int, int]]:
    shingles_by_id = {}
    inverted_index = defaultdict(list)
    for doc_id, text in sorted(rows):
        words = split_on_whitespace(text.lower())
        shingles_by_id[doc_id] = {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, 1))
        }
        for shingle in shingles_by_id[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if overlap / (len(shingles_by_id[a]) + len(shingles_by_id[b]) - overlap)
        >= threshold
    ]

    clusters = {doc_id: {doc_id} for doc_id in shingles_by_id}
    for a, b in edges:
        merged = clusters[a] | clusters[b]
        clusters.update(dict.fromkeys(merged, merged))
    degrees = Counter(doc_id for edge in edges for doc_id in edge)
    return [
        (doc_id, min(clusters[doc_id]), degrees[doc_id]) for doc_id in shingles_by_id
    ]


def apply_random_edits(words: list[str], n_edits: int, rng: random.Random) -> str:
    edit_positions = set(rng.sample(range(len(words)), n_edits))
    return join_words(
        f"{word}{rng.randrange(3)}" if i in edit_positions else word
        for i, word in enumerate(words)
    )


def test_sample_matches_all_pairs_reference(spark, data_dir):
    expected = joined(
        [(row["doc_id"], row["text"]) for row in load(data_dir, "documents")]
    )
    assert_same_rows(jobs.jaccard_classes(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("threshold", "size", "part_texts"),
    [(0.8, 5, 500), (0.8, 5, 12), (0.8, 5, 5), (0.7, 2, 40)],
)
def test_finds_all_edges_in_large_group_near_threshold(
    spark, many_partitions, threshold, size, part_texts
):
    rng = random.Random(size)
    base_docs = [generate_words("hot", 120)] * 3 + [generate_words("other", 90)]
    texts = [
        apply_random_edits(
            rng.choice(base_docs), rng.randrange(6 if size == 5 else 14), rng
        )
        for _ in range(200)
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result_df = near_duplicate_classes(
        create_documents_df(spark, rows),
        SimilarityConfig(threshold, size),
        part_texts=part_texts,
    )
    assert_same_rows(result_df, joined(rows, threshold, size))


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    words = generate_words("tie", 104)
    chain_words = generate_words("chain", 500)
    rows = [
        (1, join_words(words)),
        (2, join_words(words[:84]).replace("é", "É")),
        (3, join_words(words[21:])),
    ]
    ids = random.Random(0).sample(range(100, 140), 40)
    rows += [
        (doc_id, join_words(chain_words[9 * step : 9 * step + 100]))
        for step, doc_id in enumerate(ids)
    ]
    expected = [
        (1, 1, 1),
        (2, 1, 1),
        (3, 3, 0),
        *((doc_id, 100, 2 - (doc_id in (ids[0], ids[-1]))) for doc_id in ids),
    ]
    assert_same_rows(
        near_duplicate_classes(create_documents_df(spark, rows), part_texts=2), expected
    )


def test_texts_sharing_only_a_passage_are_pruned_before_pair_generation(
    spark, monkeypatch
):
    row_counts = []
    original_filter = jaccard_join.without_loners

    def filter_spy(members_df, *args):
        filtered_df = original_filter(members_df, *args)
        row_counts.extend([members_df.count(), filtered_df.count()])
        return filtered_df

    monkeypatch.setattr(jaccard_join, "without_loners", filter_spy)
    texts = [
        join_words(generate_words("common", 60), generate_words(doc_id, 90))
        for doc_id in range(2000)
    ]
    texts += [f"{text} again" for text in texts[:50]]
    expected = [
        (doc_id, doc_id % 2000, int(doc_id % 2000 < 50)) for doc_id in range(len(texts))
    ]
    assert_same_rows(
        near_duplicate_classes(
            create_documents_df(spark, enumerate(texts)), part_texts=3
        ),
        expected,
    )
    assert row_counts[1] < row_counts[0] / 5


def test_counts_edges_in_large_cluster_without_materialising_pairs(spark):
    page, count = generate_words("page", 60), 30_000
    copies_df = spark.range(count).select(
        col("id").alias("doc_id"), concat_ws(" ", lit(page), "id").alias("text")
    )
    others_df = create_documents_df(
        spark,
        [
            (count, f"{join_words(page)} 7"),
            (count + 1, join_words(page[:51])),
            (count + 2, "apart"),
        ],
    )
    cluster_counts_df = (
        near_duplicate_classes(copies_df.union(others_df))
        .groupBy("class_id", "n_links")
        .count()
    )
    assert_same_rows(cluster_counts_df, [(0, count + 1, count + 2), (count + 2, 0, 1)])


@pytest.fixture
def clique_sizes(monkeypatch) -> list[int]:
    """Record the size of each clique found during the join."""
    sizes = []
    original_find_cliques = jaccard_join.find_cliques

    def find_cliques_spy(*args):
        cliques_df = original_find_cliques(*args)
        sizes.extend(size for _, size in cliques_df.groupBy("clique").count().collect())
        return cliques_df

    monkeypatch.setattr(jaccard_join, "find_cliques", find_cliques_spy)
    return sizes


def make_near_duplicate(words: list[str], variant_id: int) -> str:
    """Return the text with one interior word replaced by ``variant_id``, which changes five shingles."""
    position = 4 + variant_id % (len(words) - 8)
    return join_words(words[:position], [str(variant_id)], words[position + 1 :])


def test_near_duplicates_form_one_clique_when_original_is_absent(spark, clique_sizes):
    # Each copy has a similarity of 0.91 to the original page, but only 0.83 to most other copies.
    page, count = generate_words("page", 110), 3000
    rows = [(doc_id, make_near_duplicate(page, doc_id)) for doc_id in range(count)]
    expected = [(doc_id, 0, count - 1) for doc_id in range(count)]
    assert_same_rows(
        near_duplicate_classes(create_documents_df(spark, rows), part_texts=50),
        expected,
    )
    assert clique_sizes == [count]


def test_dissimilar_copies_cluster_via_original_when_count_links_is_disabled(
    spark, clique_sizes
):
    # Each copy has a similarity of 0.84 to the original page and 0.70 to most other copies. The last rows are less similar.
    page = generate_words("page", 60)
    rows = [
        *((doc_id, make_near_duplicate(page, doc_id)) for doc_id in range(200)),
        (200, join_words(page)),
    ]
    rows += [
        (
            -suffix_length,
            join_words(
                [make_near_duplicate(page, 20)], generate_words("tail", suffix_length)
            ),
        )
        for suffix_length in (10, 20, 80)
    ]
    expected = [(doc_id, class_id) for doc_id, class_id, _ in joined(rows)]
    assert Counter(class_id for _, class_id in expected) == {-20: 203, -80: 1}
    assert_same_rows(
        near_duplicate_classes(
            create_documents_df(spark, rows), count_links=False, part_texts=5
        ),
        expected,
    )
    assert max(clique_sizes) > 180


def test_posterior_matches_beta_tail_probability():
    grid = (np.arange(200_000) + 0.5) / 200_000
    for matches, probability in enumerate(SimilarityConfig().posterior(16)):
        density = grid**matches * (1 - grid) ** (16 - matches)
        assert probability == pytest.approx(
            density[grid >= 0.8].sum() / density.sum(), rel=1e-3
        )


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    config = SimilarityConfig()
    base_docs = [generate_words(seed, 104) for seed in range(500)]
    texts = [join_words(words[:end]) for end in (104, 84, 44) for words in base_docs]
    signatures = config.signatures(shingle_sets(pa.array(texts), 5))
    left_indices = np.arange(500)
    assert len(config.promising(signatures, left_indices, left_indices + 500)[0]) == 500
    assert len(config.promising(signatures, left_indices, left_indices + 1000)[0]) == 0


def test_connected_components_converges_quickly_on_long_path(spark):
    nodes = random.Random(0).sample(range(300), 300)
    store_calls = []
    edges_df = table(
        spark,
        "node long, parent long",
        [sorted(pair, reverse=True) for pair in pairwise(nodes)],
    )
    with scratch_tables(spark) as store:
        roots_df = connected_components(
            edges_df, lambda df: store_calls.append(1) or store(df)
        )
        assert_same_rows(roots_df, [(node, 0) for node in range(1, 300)])
    assert len(store_calls) < 25


def test_edge_case_rows(spark):
    text = join_words(generate_words("text", 30))
    long_doc_words = generate_words("long", 120_000)
    rows = [
        (None, text),
        (None, text),
        (1, None),
        (2, ""),
        (3, "Two words"),
        (4, "two\nwords"),
        (5, "two"),
    ]
    rows += [
        (6, text),
        (6, text),
        (7, text),
        (8, join_words(long_doc_words)),
        (9, join_words(long_doc_words[100:])),
        (10, "a"),
        (10, "b"),
    ]
    docs_df = add_conflicting_columns(create_documents_df(spark, rows), "class_id")
    expected_class_ids = {1: 1, 2: 1, 3: 3, 4: 3, 6: 6, 7: 6, 8: 8, 9: 8}
    assert_same_rows(
        near_duplicate_classes(docs_df),
        [(5, 5, 0), (10, 10, 0), *((*pair, 1) for pair in expected_class_ids.items())],
    )

    deduplicated = collect_sorted_by_id(drop_near_duplicates(docs_df))
    assert [row["doc_id"] for row in deduplicated] == [None, None, 1, 3, 5, 6, 8, 10]
    assert list(deduplicated[0]) == docs_df.columns
    assert_columns_unchanged(deduplicated)
    assert (
        collect_sorted_by_id(drop_near_duplicates(create_documents_df(spark, []))) == []
    )
