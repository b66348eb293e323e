"""Tests for DartMinHash and near-duplicate grouping, checked against brute-force comparison."""

import numpy as np
import pytest

from postlens.llm import near_dedup, queries
from postlens.llm.darts import dart_signature, weights_to_strips
from tests.llm.brute_force import duplicate_classes
from tests.llm.samples import (
    make_documents_df,
    replace_random_words,
    edge_case_rows,
    prose,
)
from tests.support import query_duckdb, sort_nulls_first, rows


def collect_class_ids(groups_df) -> dict[int, int]:
    group_rows = groups_df.collect()
    assert all(row.kept == (row.doc_id == row.class_id) for row in group_rows)
    return {row.doc_id: row.class_id for row in group_rows}


@pytest.fixture
def verified_pairs(monkeypatch) -> list[int]:
    """Record the number of candidate pairs passed to each verification call."""
    counts, verify = [], near_dedup._verified

    def verify_spy(pairs_df, *args):
        counts.append(pairs_df.count())
        return verify(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_verified", verify_spy)
    return counts


@pytest.mark.parametrize(("n_elements", "scale"), [(1, 9), (20, 0.4), (3000, 3)])
def test_signature_match_rate_approximates_weighted_jaccard(n_elements, scale):
    rng = np.random.default_rng(n_elements)
    elements = rng.integers(2**63, size=n_elements).astype(np.uint64)
    a, b = rng.uniform(0, scale, (2, n_elements))
    sig_a, sig_b = (
        dart_signature(*weights_to_strips(elements, weights), 8192)
        for weights in (a, b)
    )
    expected = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert (sig_a == sig_b).mean() == pytest.approx(expected, abs=0.02)
    assert np.array_equal(
        sig_a, dart_signature(*weights_to_strips(elements[::-1], a[::-1]), 8192)
    )


def test_groups_match_brute_force_for_variants_chains_and_boilerplate(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "_TILE_SIDE", 7)
    words = prose(1, 900).split()
    texts = [replace_random_words(prose(2, 150), n % 8, n) for n in range(120)]
    texts += [" ".join(words[start : start + 200]) for start in range(0, 700, 17)]
    texts += [f"{prose(3, 100)} {prose(n, 4 + n % 40)}" for n in range(100, 200)]
    texts += [prose(n) for n in range(300, 330)] + [
        prose(300).upper().replace(" ", " ,\n")
    ]
    groups_df = near_dedup.near_duplicate_groups(
        make_documents_df(spark, enumerate(texts))
    )
    assert collect_class_ids(groups_df) == duplicate_classes(dict(enumerate(texts)))


def test_threshold_is_inclusive_and_shingles_are_weighted_by_frequency(spark):
    def make_text(prefix: str, n_shingles: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(n_shingles + 4))

    texts = [
        make_text("a", 100),
        make_text("a", 80),
        make_text("b", 100),
        make_text("b", 79),
    ]
    texts += ["la di da " * 100, "la di da " * 90, "la di da " * 20]
    groups_df = near_dedup.near_duplicate_groups(
        make_documents_df(spark, enumerate(texts))
    )
    assert collect_class_ids(groups_df) == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6}


def test_large_groups_need_about_one_verification_per_document(spark, verified_pairs):
    texts = [replace_random_words(prose(1, 150), n % 7, n) for n in range(1000)] + [
        prose(2)
    ] * 1000
    texts += [f"{prose(3, 100)} {prose(n, 30)}" for n in range(1000, 2000)]
    class_ids = collect_class_ids(
        near_dedup.near_duplicate_groups(make_documents_df(spark, enumerate(texts)))
    )
    assert all(class_ids[n] == 0 for n in range(1000) if n % 7 <= 3)
    assert all(class_ids[n] == (1000 if n < 2000 else n) for n in range(1000, 3000))
    assert sum(verified_pairs) < 2 * len(texts)


def test_duplicate_ids_do_not_multiply_comparisons(spark, monkeypatch):
    comparison_counts = []
    verify = near_dedup._verified

    def verify_spy(pairs_df, shingles, similarity):
        comparison_counts.append(
            verify(pairs_df, shingles, near_dedup.SimilarityConfig(threshold=0)).count()
        )
        return verify(pairs_df, shingles, similarity)

    monkeypatch.setattr(near_dedup, "_verified", verify_spy)
    documents = [(1, prose(1)), (2, replace_random_words(prose(1), 1, 0))] * 200
    documents += [(1 + n % 3, prose(n)) for n in range(100, 400)]
    groups_df = near_dedup.near_duplicate_groups(make_documents_df(spark, documents))
    assert collect_class_ids(groups_df) == {1: 1, 2: 1, 3: 3}
    assert sum(comparison_counts) == 1


def test_groups_and_deduplicates_edge_case_rows(spark):
    df = make_documents_df(
        spark, [*edge_case_rows(), (None, "one"), (20, "other"), (20, "ONE")]
    )
    canonical_ids = {1: 0, 6: 5, 20: 3}
    ids = [row.doc_id for row in df.collect()]
    expected = [
        (doc_id, canonical_ids.get(doc_id, doc_id), doc_id not in canonical_ids)
        for doc_id in ids
    ]
    assert rows(near_dedup.near_duplicate_groups(df)) == sort_nulls_first(expected)
    deduplicated_rows = {row for row in rows(df) if row[0] not in canonical_ids}
    assert rows(near_dedup.drop_near_duplicates(df)) == sort_nulls_first(
        deduplicated_rows
    )


def test_empty_input_returns_no_groups(spark):
    assert rows(near_dedup.near_duplicate_groups(make_documents_df(spark, []))) == []


def test_groups_match_brute_force_for_documents_table(spark, small_data):
    texts = dict(query_duckdb(small_data, "SELECT doc_id, text FROM documents"))
    assert collect_class_ids(
        queries.near_duplicates(spark, small_data)
    ) == duplicate_classes(texts)
