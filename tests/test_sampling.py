"""Tests that capping, balancing and splitting are exact, deterministic and independent of partitioning."""

from collections import Counter

import pytest
from pyspark.sql.functions import desc

from postlens.functions.hashing import seeded_hash
from postlens.operators import sampling
from postlens.queries import sampling as queries
from tests.support import query_duckdb, get_physical_plan, rows


def make_labelled_df(spark, n_pos: int, n_neg: int):
    return spark.range(n_pos + n_neg).selectExpr(
        "id AS post_id", f"int(id < {n_pos}) AS label"
    )


def count_kept_by_label(posts) -> dict:
    return dict(posts.filter("kept").groupBy("label").count().collect())


@pytest.mark.parametrize(
    ("limit", "expected"),
    [(0, {0: 9, 1: 5}), (3, {0: 3, 1: 3}), (7, {0: 7, 1: 5}), (99, {0: 9, 1: 5})],
)
def test_limit_caps_rows_per_class(spark, limit, expected):
    capped = sampling.limit_classes(make_labelled_df(spark, 5, 9), limit)
    assert (
        count_kept_by_label(capped)
        == expected
        == dict(capped.select("label", "n_kept").collect())
    )


@pytest.mark.parametrize(
    ("n_pos", "n_neg"), [(3, 10), (5000, 1), (4, 4), (0, 10), (0, 0)]
)
def test_balancing_downsamples_to_minority_class_size(spark, n_pos, n_neg):
    n_min = min(n_pos, n_neg)
    balanced = sampling.balance_classes(make_labelled_df(spark, n_pos, n_neg))
    assert count_kept_by_label(balanced) == ({0: n_min, 1: n_min} if n_min else {})
    assert "Exchange" not in get_physical_plan(balanced)


def test_sample_matches_full_sort_regardless_of_partitioning(spark):
    posts = make_labelled_df(spark, 20_000, 0)
    expected = rows(
        posts.orderBy(seeded_hash("post_id", "sample", 42)).limit(777).select("post_id")
    )

    def sample_ids(df, seed=42):
        return rows(
            sampling.limit_classes(df, 777, seed=seed).filter("kept").select("post_id")
        )

    assert (
        sample_ids(posts)
        == sample_ids(posts.orderBy(desc("post_id")).repartition(13))
        == expected
    )
    assert sample_ids(posts, seed=1) != expected


def test_downsampling_is_exact_for_class_requiring_three_scans(spark):
    balanced = sampling.balance_classes(make_labelled_df(spark, 30_000_000, 1_234_567))
    assert count_kept_by_label(balanced) == {0: 1_234_567, 1: 1_234_567}


def test_rejects_invalid_arguments(spark):
    with pytest.raises(ValueError, match="negative"):
        sampling.limit_classes(make_labelled_df(spark, 2, 2), -1)
    with pytest.raises(ValueError, match="share a label"):
        sampling.limit_classes(make_labelled_df(spark, 5, 5), 2, key="label")


def test_generated_ids_are_unique_and_deterministic_with_many_duplicates(spark):
    skewed_text_expr = "CASE id % 3 WHEN 0 THEN 'x' WHEN 1 THEN string(id) END AS text"
    posts = spark.range(3000).selectExpr(skewed_text_expr)
    rows_with_ids = rows(sampling.with_post_ids(posts, copies_per_block=70))
    assert len({post_id for post_id, _ in rows_with_ids}) == 3000
    assert Counter(text for _, text in rows_with_ids) == Counter(
        text for (text,) in posts.collect()
    )
    assert rows(sampling.with_post_ids(posts.repartition(5))) == rows_with_ids


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_sampling_queries_cap_balance_and_split_posts(spark, request, data):
    data_dir = request.getfixturevalue(data)
    posts = query_duckdb(
        data_dir, "SELECT post_id, label, tweet_text FROM labelled_posts"
    )
    text_by_id = {post_id: text for post_id, _, text in posts if text is not None}
    class_counts = Counter(label for _, label, text in posts if text is not None)

    capped_counts = {label: min(count, 500) for label, count in class_counts.items()}
    assert count_kept_by_label(queries.limit_posts(spark, data_dir)) == capped_counts
    balanced_counts = dict.fromkeys(class_counts, min(class_counts.values()))
    assert (
        count_kept_by_label(queries.balance_classes(spark, data_dir)) == balanced_counts
    )

    split_rows = queries.train_test_split(spark, data_dir).collect()
    assignments = {(text_by_id[row.post_id], row.split) for row in split_rows}
    assert len(split_rows) == len(text_by_id) and len(assignments) == len(
        set(text_by_id.values())
    )
    train_fraction = sum(split == "train" for _, split in assignments) / len(
        assignments
    )
    assert train_fraction == pytest.approx(0.75, abs=2 / len(assignments) ** 0.5)
