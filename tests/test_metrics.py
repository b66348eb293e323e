"""Tests comparing metrics, running totals and estimates with brute-force and MLlib results."""

import itertools
import random
import statistics
from collections import Counter

import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.sql.functions import col

from postlens.ml import metrics
from postlens.operators import accounts, ordering
from postlens.queries import accounts as account_queries
from postlens.queries import evaluation, profiles, sql_terms
from tests import brute_force
from tests.support import query_duckdb, sort_nulls_first, rows, setting, values


@pytest.fixture
def many_slices(spark):
    """Disable AQE coalescing so that small range partitions are not merged into one."""
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        yield


def make_scored_df(spark, pairs):
    df = spark.createDataFrame(pairs, "label int, probability double")
    return df.selectExpr(
        "*", "probability AS margin", "int(probability > 0.5) AS prediction"
    )


def test_metrics_match_hand_computed_values(spark):
    scored_df = make_scored_df(spark, [(1, 0.9), (0, 0.8), (1, 0.7), (0, 0.1)])
    report = metrics.classification_report(scored_df).first()
    assert (report.accuracy, report.weighted_f1) == (0.75, pytest.approx(11 / 15))
    assert metrics.exact_auc(scored_df).first() == (2, 2, 0.75)
    curve = metrics.roc_line(scored_df).first().curve
    assert curve == "(0.0,0.0)(0.0,0.5)(0.5,0.5)(0.5,1.0)(1.0,1.0)(1.0,1.0)"


def test_single_class_has_null_auc_and_empty_roc_curve(spark):
    scored_df = make_scored_df(spark, [(1, 0.9), (1, 1.0)])
    assert (
        metrics.exact_auc(scored_df).first()
        == metrics.estimate_auc(scored_df).first()
        == (2, 0, None)
    )
    assert (
        metrics.roc_curve(scored_df).count()
        == metrics.binned_roc_curve(scored_df).count()
        == 0
    )


def test_metrics_match_mllib_with_tied_scores(spark, many_slices):
    rng = random.Random(1)
    labels = rng.choices([0, 1], k=3000)
    pairs = [
        (y, rng.choice([0.4, *2 * [rng.betavariate(2 + y, 3 - y)]])) for y in labels
    ]
    scored_df = make_scored_df(spark, pairs)
    auc = BinaryClassificationEvaluator(rawPredictionCol="margin", numBins=0).evaluate(
        scored_df
    )
    predictions_df = scored_df.selectExpr("label", "double(prediction)")
    f1 = MulticlassClassificationEvaluator().evaluate(predictions_df)
    assert metrics.exact_auc(scored_df).first().auc == pytest.approx(auc, abs=1e-12)
    assert metrics.classification_report(
        scored_df
    ).first().weighted_f1 == pytest.approx(f1, abs=1e-12)

    curve = rows(metrics.roc_curve(scored_df))
    assert [point for point, _, _ in curve] == list(
        range(len({s for _, s in pairs}) + 2)
    )
    trapezoid_areas = [
        (x2 - x1) * (y1 + y2) / 2
        for (_, x1, y1), (_, x2, y2) in itertools.pairwise(curve)
    ]
    assert sum(trapezoid_areas) == pytest.approx(auc, abs=1e-12)


def test_auc_estimate_is_accurate_for_tightly_clustered_scores(spark):
    rng = random.Random(2)
    pairs = [
        (y, 40 + 1e-9 * rng.gauss(y, 1)) for y in rng.choices([0, 1], [30, 1], k=20_000)
    ]
    estimate = metrics.estimate_auc(make_scored_df(spark, pairs)).first()
    assert estimate.n_pos == sum(label for label, _ in pairs) == 20_000 - estimate.n_neg
    assert estimate.auc == pytest.approx(brute_force.auc(pairs), abs=0.0015)


def test_format_rate_matches_python_formatting(spark):
    rates_df = spark.range(40_001).selectExpr("id / 40000 AS rate")
    formatted = [f"{number / 40_000:.4f}" for number in range(40_001)]
    expected = [text[:3] + text[3:].rstrip("0") for text in formatted]
    assert values(rates_df, metrics.format_rate("rate")) == expected


@pytest.mark.parametrize("slices", [1, 17])
def test_running_totals_match_window_functions(spark, slices):
    df = spark.range(500).selectExpr(
        "nullif(least(id % 7, 2), 1) AS g", "id", "id % 5 AS w"
    )
    expected_df = df.selectExpr(
        "*",
        "sum(w) OVER (PARTITION BY g ORDER BY id DESC)",
        "sum(w) OVER (PARTITION BY g)",
    )
    totals_df = ordering.with_running_totals(df, ["g"], [-col("id")], ["w"], slices)
    assert rows(totals_df) == rows(expected_df)


def test_exact_medians(spark, many_slices):
    groups = {
        "one": [5],
        "two": [1, 2],
        "huge": [2**63 - 1] * 2,
        "tied": [0] * 50 + [*range(51)],
    }
    pairs = [
        (name, value) for name, numbers in groups.items() for value in [*numbers, None]
    ]
    counts_df = ordering.cumulative_value_counts(
        spark.createDataFrame(pairs, "g string, v long"), ["g"], "v"
    )
    medians_df = counts_df.groupBy("g").agg(ordering.median_from_counts(col("v")))
    assert rows(medians_df) == sort_nulls_first(
        (name, statistics.median(v)) for name, v in groups.items()
    )


def test_finds_heavy_hitter_accounts_in_long_tailed_data(spark):
    userid_expr = "if(id < 30000, 'huge', if(id % 60 = 0, 'edge', string(id % 7001)))"
    records_df = spark.range(90_000, numPartitions=9).selectExpr(
        f"{userid_expr} AS userid"
    )
    actual = rows(accounts.find_heavy_hitter_accounts(records_df))
    assert actual == [("edge", 1000, 90_000), ("huge", 30_000, 90_000)]


@pytest.fixture(params=["large_data", "awkward_data", "empty_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_auc_is_within_tolerance(spark, data_dir):
    exact_rows = sorted(query_duckdb(data_dir, evaluation.METRIC_AUC_SQL))
    expected = [
        (*counts, pytest.approx(auc, abs=0.0015)) for *counts, auc in exact_rows
    ]
    assert rows(evaluation.approx_auc(spark, data_dir)) == expected


def test_approx_account_counts_are_within_tolerance(spark, data_dir):
    query = """SELECT source_file, count(*), count(DISTINCT (userid, account_creation_date))
               FROM flagged_posts GROUP BY ROLLUP (source_file)"""
    exact_rows = sort_nulls_first(query_duckdb(data_dir, query))
    expected = [(*counts, pytest.approx(n, rel=0.03)) for *counts, n in exact_rows]
    assert rows(account_queries.approx_account_counts(spark, data_dir)) == expected


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    estimates = profiles.approx_follower_quantiles(spark, data_dir).collect()
    assert len(estimates) == 12 * len(
        query_duckdb(data_dir, "SELECT DISTINCT label FROM labelled_posts")
    )
    for label, measure, percentile, n_values, estimate in estimates:
        query = f"SELECT {sql_terms.parse_bigint(measure)} FROM labelled_posts WHERE label = {label}"
        numbers = [
            number for (number,) in query_duckdb(data_dir, query) if number is not None
        ]
        sign_counts = Counter(
            (number > estimate) - (number < estimate) for number in numbers
        )
        assert sign_counts.total() == n_values and sign_counts[0] > 0
        assert 100 * sign_counts[-1] <= (percentile + 1) * n_values
        assert 100 * (sign_counts[-1] + sign_counts[0]) >= (percentile - 1) * n_values
