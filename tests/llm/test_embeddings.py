"""Tests for embedding deduplication and top-k search against brute-force matrix products."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postlens.llm import arrays, queries, top_k
from postlens.llm.embedding_dedup import embedding_groups, plan_passes
from tests.llm.brute_force import smallest_relatives
from tests.llm.samples import with_clashing_columns
from tests.support import assert_matches_sql, sort_nulls_first, rows

NAN, INFINITY = float("nan"), float("inf")
SPARSE_ENTRIES = st.lists(st.tuples(st.integers(0, 6), st.integers(-4, 4)), max_size=6)


def make_embeddings_df(spark, pairs):
    df = spark.createDataFrame(list(pairs), "vec_id long, embedding array<double>")
    return with_clashing_columns(df)


def brute_force_groups(matrix: np.ndarray) -> list[tuple]:
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    component_ids = smallest_relatives(np.argwhere(adjacency).tolist())
    return [
        (n, degree - 1, component_ids[n], component_ids[n] == n)
        for n, degree in enumerate(adjacency.sum(1))
    ]


def brute_force_top_k(corpus: dict, query: list, k: int, excluded_id) -> list[tuple]:
    def score(row: list) -> int:
        return sum(
            a * b for term, a in row for query_term, b in query if term == query_term
        )

    scores = [
        (row_id, score(row)) for row_id, row in corpus.items() if row_id != excluded_id
    ]
    return sorted(scores, key=lambda hit: (-hit[1], hit[0]))[:k]


def test_cluster_larger_than_window_retains_all_edges(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(900, 32))
    matrix[:300] = matrix[0] + rng.normal(0, 0.05, (300, 32))
    matrix[300:350] = matrix[5]
    matrix[800:] = matrix[700:800] * 3 + rng.normal(0, 0.1, (100, 32))
    result_df = embedding_groups(
        make_embeddings_df(spark, enumerate(matrix.tolist())), window=8
    )
    assert rows(result_df) == brute_force_groups(matrix)


def test_recalls_pairs_just_above_threshold_and_rejects_pairs_below(spark):
    bases = np.linalg.qr(np.random.default_rng(1).normal(size=(1500, 64, 2)))[0]
    cosines = np.where(np.arange(1500) < 1000, 0.9001, 0.8999)[:, None]
    paired_vectors = cosines * bases[:, :, 0] + np.sqrt(1 - cosines**2) * bases[:, :, 1]
    embeddings_df = make_embeddings_df(
        spark, enumerate(np.vstack([bases[:, :, 0], paired_vectors]).tolist())
    )
    degrees = np.array(
        [row[1] for row in rows(embedding_groups(embeddings_df, window=32))]
    )
    assert degrees.max() == 1 and np.array_equal(degrees[:1500], degrees[1500:])
    assert degrees[:1000].mean() >= 0.98 and not degrees[1000:1500].any()


def test_pass_count_scales_with_table_size_to_maintain_recall():
    passes = [
        plan_passes(n_vectors, 0.9, 512, 0.99)[1]
        for n_vectors in (0, 512, 10**5, 10**8)
    ]
    assert passes == [1, 1, 14, 73]


def test_embedding_groups_handle_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, NAN],
        [INFINITY, 0.0],
    ] * 2
    valid_rows = [
        (20, [1e300, 0.0]),
        (21, [1e-300]),
        (22, [0.0, 1.0]),
        (22, [0.0, 1.0]),
        (23, [-1.0]),
    ]
    embeddings_df = make_embeddings_df(
        spark, [*enumerate(invalid_vectors), *valid_rows, (None, [1.0, 0.0])]
    )
    expected = [(n, 0, n, True) for n in [None, *range(len(invalid_vectors)), 23]]
    expected += [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 1, 22, True),
        (22, 1, 22, True),
    ]
    assert rows(embedding_groups(embeddings_df)) == sort_nulls_first(expected)
    assert rows(embedding_groups(embeddings_df.limit(0))) == []


@settings(deadline=None)
@given(
    st.lists(SPARSE_ENTRIES, min_size=1, max_size=30),
    SPARSE_ENTRIES,
    st.integers(1, 4),
    st.integers(0, 5),
)
def test_shard_returns_exact_top_k_with_ties_and_negative_weights(
    corpus, query, k, excluded_id
):
    entries = np.array([entry for row in corpus for entry in row], np.int64).reshape(
        -1, 2
    )
    offsets = arrays.lengths_to_offsets(np.array([len(row) for row in corpus]))
    index = top_k.ShardIndex(np.arange(len(corpus)), *entries.T, offsets)
    actual = index.best(*np.array(query, np.int64).reshape(-1, 2).T, k, excluded_id)
    assert list(zip(*actual)) == brute_force_top_k(
        dict(enumerate(corpus)), query, k, excluded_id
    )


def test_postings_of_common_low_weight_term_are_probed_but_not_traversed(monkeypatch):
    traversed_lengths = []
    original_traverse = top_k.Postings.traverse

    def traverse_spy(postings, scores, factor):
        traversed_lengths.append(len(postings.weights))
        original_traverse(postings, scores, factor)

    monkeypatch.setattr(top_k.Postings, "traverse", traverse_spy)
    corpus = [[(0, 1), (1, 50 + n)] if n < 10 else [(0, 1)] for n in range(5000)]
    entries = np.array([entry for row in corpus for entry in row])
    offsets = arrays.lengths_to_offsets(np.array([len(row) for row in corpus]))
    index = top_k.ShardIndex(np.arange(5000), *entries.T, offsets)
    ids, scores = index.best(np.array([0, 1]), np.array([1, 1]), k=2)
    assert (ids.tolist(), scores.tolist(), traversed_lengths) == (
        [9, 8],
        [60, 59],
        [10],
    )


def test_top_k_is_exact_across_multiple_shards_and_blocks(spark):
    rng = random.Random(0)
    corpus = {
        n: [(rng.randrange(12), rng.randint(-3, 3)) for _ in range(n % 6)]
        for n in range(200)
    }
    valid_rows = [
        (n, [t for t, _ in row], [w for _, w in row]) for n, row in corpus.items()
    ]
    invalid_rows = [
        (None, [1], [99]),
        (300, None, [99]),
        (310, [1], [None]),
        (320, [1, 2], [99]),
    ]
    schema = "id long, terms array<int>, weights array<int>"
    corpus_df = with_clashing_columns(
        spark.createDataFrame(valid_rows + valid_rows[:40] + invalid_rows, schema)
    )
    result_df = top_k.max_score_search(
        corpus_df, corpus_df.filter("id % 10 = 0"), 4, shard_rows=9, block_rows=6
    )
    assert rows(result_df) == [
        (query_id, rank, *hit)
        for query_id in range(0, 200, 10)
        for rank, hit in enumerate(
            brute_force_top_k(corpus, corpus[query_id], 4, query_id), 1
        )
    ]
    assert rows(top_k.max_score_search(corpus_df.limit(0), corpus_df, 4)) == []
    assert rows(top_k.max_score_search(corpus_df, corpus_df.limit(0), 4)) == []


def test_top_inner_products_skip_invalid_vectors_and_return_all_when_fewer_than_k(
    spark, tmp_path
):
    vectors = [
        [0.5, -0.001],
        [1.0, 1.0],
        None,
        [1.0, None],
        [NAN, 1.0],
        [-INFINITY, 1.0],
    ]
    embeddings_df = make_embeddings_df(
        spark, [*enumerate(vectors), (6, [0.0, 0.0]), (50, None)]
    )
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    result_df = queries.top_inner_products(spark, str(tmp_path))
    assert rows(result_df) == [(0, 1, 1, 128 * 256 - 256), (0, 2, 6, 0)]


@pytest.mark.parametrize("data", ["small_data", "large_data"])
def test_top_inner_products_match_reference_sql(spark, request, data):
    data_dir = request.getfixturevalue(data)
    result_df = queries.top_inner_products(spark, data_dir)
    assert_matches_sql(result_df, queries.TOP_INNER_PRODUCTS_SQL, data_dir)


def test_top_k_deduplicates_hot_id_keeping_smallest_vector(spark):
    columns = "least(id, 3) AS id", "array(0) AS terms", "array(id) AS weights"
    corpus_df = spark.range(1, 100_000).selectExpr(*columns)
    result_df = top_k.max_score_search(
        corpus_df, corpus_df, k=1, shard_rows=2, block_rows=2
    )
    assert rows(result_df) == [(1, 1, 3, 3), (2, 1, 3, 6), (3, 1, 2, 6)]
