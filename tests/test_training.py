"""Check model fits against a reference Newton solver, and end-to-end training by holdout metrics."""

import itertools
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, isnotnull, when

from postlens.defaults import MAX_ITERS, REG_PARAMS, THRESHOLDS
from postlens.functions.hashing import is_sampled
from postlens.ml.encoders import TokenEncoder
from postlens.ml.fitting import LogisticTrainer, Grid
from postlens.ml.store import load_detector
from postlens.operators.sampling import assign_split
from postlens.plans import training
from postlens.queries import sql_terms
from postlens.queries import training as queries
from postlens.queries.curation import LABEL_UNION_SQL
from postlens.sources.tables import read_table
from tests import brute_force
from tests.support import query_duckdb, rows, values, write_files


def load_vectors(data_dir: str) -> list[np.ndarray]:
    records = query_duckdb(
        data_dir, f"SELECT vector_id, features, label FROM {sql_terms.VALID_VECTORS}"
    )
    return [np.array(column) for column in zip(*records)]


def minority_class_count(data_dir: str) -> int:
    return min(
        query_duckdb(
            data_dir, "SELECT count(tweet_text) FROM labelled_posts GROUP BY label"
        )
    )[0]


@pytest.mark.parametrize("data", ["small_data", "large_data", "awkward_data"])
def test_fits_converge_to_reference_minimum(spark, request, data):
    data_dir = request.getfixturevalue(data)
    _, features, labels = load_vectors(data_dir)
    fits = queries.fit_classifier(spark, data_dir).collect()
    assert [(fit.reg_param, fit.n_rows) for fit in fits] == [
        (r, len(labels)) for r in REG_PARAMS
    ]
    for fit in fits:
        problem = (features, labels, fit.reg_param)
        coefficients = np.array(fit.coefficients)
        min_objective = brute_force.objective(
            *problem, *brute_force.newton_fit(*problem)
        )
        recomputed_objective = brute_force.objective(
            *problem, fit.intercept, coefficients
        )
        assert fit.objective == pytest.approx(recomputed_objective, rel=1e-9)
        assert fit.objective == pytest.approx(min_objective, rel=1e-3)
        assert not coefficients[features.std(axis=0) == 0].any()


def test_tuning_uses_validation_set_and_refits_best_model(spark, tmp_path, large_data):
    trials = queries.tune_classifier(
        spark, large_data, str(tmp_path / "model")
    ).collect()
    grid = list(itertools.product(REG_PARAMS, MAX_ITERS, THRESHOLDS))
    assert [trial[:3] for trial in trials] == grid
    best_trial = max(trials, key=lambda trial: trial.auc)
    assert [trial for trial in trials if trial.is_best] == [best_trial]

    ids, features, labels = load_vectors(large_data)
    vectors_df = read_table(spark, large_data, "post_vectors")
    validation_df = vectors_df.filter(is_sampled("vector_id", 0.2, "validation", 42))
    is_validation = np.isin(ids, rows(validation_df.select("vector_id")))
    assert is_validation.mean() == pytest.approx(0.2, abs=0.03)
    for reg_param, auc in {(trial.reg_param, trial.auc) for trial in trials}:
        _, coefficients = brute_force.newton_fit(
            features[~is_validation], labels[~is_validation], reg_param
        )
        expected = brute_force.auc(
            zip(labels[is_validation], features[is_validation] @ coefficients)
        )
        assert auc == pytest.approx(expected, abs=1e-3)

    best_classifier = load_detector(spark, str(tmp_path / "model")).classifier
    _, refit_coefficients = brute_force.newton_fit(
        features, labels, best_trial.reg_param
    )
    assert best_classifier.coefficients == pytest.approx(refit_coefficients, abs=0.01)


def test_refits_with_higher_max_iter_only_if_lower_limit_was_reached(spark):
    columns = "int(id % 5 < 2) AS label", "array(int(id % 10)) AS encoding"
    examples = spark.range(99).selectExpr(*columns)
    fits = LogisticTrainer(examples, size=10).fit_each_limit(0.01, [1, 500, 900])
    assert fits[1].objective > fits[500].objective and fits[900] is fits[500]


def test_training_queries_handle_empty_input(spark, empty_data):
    assert queries.fit_classifier(spark, empty_data).count() == 0
    trials = queries.tune_classifier(spark, empty_data).collect()
    assert [(trial.auc, trial.is_best) for trial in trials] == [(None, True)] + [
        (None, False)
    ] * 17
    assert rows(queries.learning_curve(spark, empty_data))[0] == (
        0,
        0,
        0,
        None,
        None,
        None,
    )


@pytest.fixture
def corpora(tmp_path) -> list[str]:
    """Write two synthetic corpora separable by one word, plus an empty one, and return their paths.

    Half of the flagged corpus consists of duplicates of a single post.
    """
    flagged = [f'"KIRMIZI, ""{number}""\nbayrak"' for number in range(150)] + [
        "KIRMIZI"
    ] * 150
    verified = [f"mavi {number} bayrak" for number in range(120)] + ['""']
    files = {"flagged.csv": flagged, "verified.csv": verified, "nothing.csv": ['""']}
    contents = {
        name: "\n".join(["tweet_text", *texts]) for name, texts in files.items()
    }
    write_files(tmp_path, contents)
    return [str(tmp_path / name) for name in files]


def test_training_from_files_saves_model_and_roc_curve(spark, tmp_path, corpora):
    model_path = str(tmp_path / "model")
    roc_path = tmp_path / "roc.txt"
    run = training.train_detector(
        spark, *corpora[:2], model_path, str(roc_path), limit=100, uncased=True
    )
    report = run.report
    assert (report.n_pos, report.n_neg, report.n_used) == (300, 120, 200)
    assert (report.reg_param, report.max_iter, report.threshold) == (0.1, 50000, 0.5)
    assert report.evaluation == training.Evaluation(
        report.evaluation.n_test, 1.0, 1.0, 1.0, 1.0
    )
    assert (
        load_detector(spark, model_path) == run.detector
        and run.detector.encoder.name == "uncased"
    )
    points_re = r"(\([01]\.\d{1,4},[01]\.\d{1,4}\))*"
    assert re.fullmatch(
        rf"\(0.0,0.0\){points_re}\(0.0,1.0\){points_re}\(1.0,1.0\)",
        roc_path.read_text(),
    )

    scored = run.scored_posts().collect()
    assert Counter(row.label for row in scored if row.split != "unused") == {
        0: 100,
        1: 100,
    }
    assert sum(row.split == "test" for row in scored) == report.evaluation.n_test
    assert len(scored) == 420 and all(row.prediction == row.label for row in scored)


@pytest.mark.parametrize("id_column", [None, "number"])
def test_unreached_limit_preserves_results_without_materializing_text(
    spark, tmp_path, monkeypatch, id_column
):
    for name, size in (("flagged", 150), ("verified", 60)):
        records = [
            f"{name}{n},{'copy' if n % 3 else f'{name} {n % 20}'}" for n in range(size)
        ]
        (tmp_path / name).write_text("\n".join(["number,tweet_text", *records]))
    paths = [str(tmp_path / name) for name in ("flagged", "verified", "model", "roc")]
    unlimited_run = training.train_detector(spark, *paths, id_column=id_column)

    def materialize_without_text(df, materialize=training.materialize):
        assert "tweet_text" not in df.columns
        return materialize(df)

    monkeypatch.setattr(training, "materialize", materialize_without_text)
    limited_run = training.train_detector(
        spark, *paths, limit=1000, id_column=id_column
    )

    def collect_probabilities(run: training.Training) -> dict:
        return {
            (row.post_id, row.split): row.probability
            for row in run.scored_posts().collect()
        }

    assert limited_run.report.n_used == 120
    assert collect_probabilities(limited_run) == pytest.approx(
        collect_probabilities(unlimited_run)
    )


def test_rejects_empty_class(spark, tmp_path, corpora):
    flagged_path, _, empty_path = corpora
    with pytest.raises(ValueError, match="300 flagged and 0 verified"):
        training.train_detector(
            spark, flagged_path, empty_path, f"{tmp_path}/model", f"{tmp_path}/roc"
        )
    assert not (tmp_path / "model").exists()


def test_no_leakage_from_test_split(spark, tmp_path, small_data):
    posts = read_table(spark, small_data, "labelled_posts").filter(
        isnotnull("tweet_text")
    )
    leaked_label = when(assign_split("post_id") == "test", col("label").cast("string"))
    leaky_posts = posts.withColumn("tweet_text", coalesce(leaked_label, "tweet_text"))
    baseline_classifier, leaky_classifier = (
        training.train_on_posts(
            df,
            TokenEncoder(),
            f"{tmp_path}/model",
            f"{tmp_path}/roc",
            grid=Grid([1.0, 0.1]),
        ).detector.classifier
        for df in (posts, leaky_posts)
    )
    assert baseline_classifier.coefficients == pytest.approx(
        leaky_classifier.coefficients, abs=1e-9
    )


def test_saved_training_set_is_balanced_and_deterministic(spark, tmp_path, small_data):
    posts = read_table(spark, small_data, "labelled_posts")
    target = str(tmp_path / "set")
    outputs = []
    for input_df in (posts, posts.repartition(5)):
        counts = training.build_training_set(input_df, TokenEncoder(), target).collect()
        outputs.append(sorted(spark.read.parquet(target).collect()))
    assert outputs[0] == outputs[1] and len(outputs[0]) == 2 * minority_class_count(
        small_data
    )
    for row in counts:
        assert (
            row.n_kept == row.n_train + row.n_test == minority_class_count(small_data)
        )
        assert 0.65 < row.n_train / row.n_kept < 0.85
    for row in outputs[0]:
        assert row.features.indices.tolist() == brute_force.positions(row.tweet_text)


def test_end_to_end_training_from_raw_sources(spark, large_data):
    (result,) = queries.raw_to_detector(spark, large_data).collect()
    counts_sql = f"""SELECT count(*) FROM ({LABEL_UNION_SQL})
                 WHERE {sql_terms.trim_text("tweet_text")} <> '' GROUP BY label ORDER BY label"""
    assert [(result.n_neg,), (result.n_pos,)] == query_duckdb(large_data, counts_sql)
    assert (
        result.n_used == 2 * result.n_neg and 0.2 < result.n_test / result.n_used < 0.3
    )
    assert result.test_auc > 0.7


def test_model_roundtrip_preserves_predictions(spark, small_data):
    scored = queries.model_roundtrip(spark, small_data).collect()
    assert {(row.encoder, row.threshold) for row in scored} == {("uncased", 0.7)}
    assert all(row.probability_before == row.probability_after for row in scored)
    assert brute_force.auc((row.label, row.probability_after) for row in scored) > 0.75


def test_all_encoders_meet_auc_threshold_on_same_split(spark, large_data):
    results = queries.compare_encoders(spark, large_data).collect()
    assert [row.encoder for row in results] == ["cased", "uncased", "normalized"]
    sizes = {(row.n_used, row.n_test) for row in results}
    assert sizes == {(2 * minority_class_count(large_data), results[0].n_test)}
    assert all(row.test_auc > 0.75 for row in results)


def test_auc_improves_with_training_set_size(spark, large_data):
    curve = queries.learning_curve(spark, large_data).collect()
    n_min = minority_class_count(large_data)
    assert [row[:2] for row in curve] == [
        (100, 100),
        (1000, 1000),
        (10000, n_min),
        (0, n_min),
    ]
    assert curve[1].test_auc > 0.65 and curve[3].test_auc > max(0.75, curve[1].test_auc)


def test_detector_generalises_to_held_out_accounts(spark, large_data):
    accounts = queries.account_holdout_detector(spark, large_data).collect()
    assert len({(row.label, row.account) for row in accounts}) == len(accounts)
    holdout_scores = [
        (row.label, row.mean_probability) for row in accounts if row.split == "test"
    ]
    assert (
        0.2 < len(holdout_scores) / len(accounts) < 0.3
        and brute_force.auc(holdout_scores) > 0.65
    )


def test_profile_features_improve_auc(spark, large_data):
    test_rows = (
        queries.train_profile_detector(spark, large_data)
        .filter("split = 'test'")
        .collect()
    )
    assert (
        brute_force.auc((row.label, row.text_probability) for row in test_rows) > 0.75
    )
    assert (
        brute_force.auc((row.label, row.profile_probability) for row in test_rows)
        > 0.85
    )


def test_experiment_row_counts_on_edge_case_data(spark, awkward_data):
    n_min = minority_class_count(awkward_data)
    assert set(values(queries.build_training_set(spark, awkward_data), "n_kept")) == {
        n_min
    }
    assert set(values(queries.compare_encoders(spark, awkward_data), "n_used")) == {
        2 * n_min
    }
    assert set(values(queries.learning_curve(spark, awkward_data), "n_per_class")) == {
        n_min
    }

    account_counts_sql = f"""
        SELECT label, account, count(*) FROM (
            SELECT 1 AS label, userid AS account, tweet_text
            FROM flagged_posts WHERE {sql_terms.IS_FLAGGED}
            UNION ALL
            SELECT 0, "user".id::VARCHAR, {sql_terms.FULL_TEXT}
            FROM archive_posts WHERE {sql_terms.IS_VERIFIED})
        WHERE account IS NOT NULL AND tweet_text IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    scored_accounts = rows(queries.account_holdout_detector(spark, awkward_data))
    assert [row[:3] for row in scored_accounts] == query_duckdb(
        awkward_data, account_counts_sql
    )


def test_edge_case_scores_match_reference_newton_fit(spark, awkward_data):
    posts_sql = (
        "SELECT tweet_text, label FROM labelled_posts WHERE tweet_text IS NOT NULL"
    )
    texts, labels = zip(*query_duckdb(awkward_data, f"{posts_sql} ORDER BY post_id"))

    def fit_and_predict(preprocess, is_train: list[bool]) -> np.ndarray:
        features = np.zeros((len(texts), 768))
        for row, text in zip(features, texts):
            row[brute_force.positions(preprocess(text))] = 1
        train_data = features[is_train], np.array(labels)[is_train]
        intercept, coefficients = brute_force.newton_fit(*train_data, reg_param=0.01)
        return 1 / (1 + np.exp(-intercept - features @ coefficients))

    roundtrip_rows = sorted(queries.model_roundtrip(spark, awkward_data).collect())
    expected = fit_and_predict(brute_force.fold, [True] * len(texts))
    assert [row.probability_after for row in roundtrip_rows] == pytest.approx(
        expected, abs=1e-3
    )

    profile_rows = sorted(queries.train_profile_detector(spark, awkward_data).collect())
    expected = fit_and_predict(str, [row.split == "train" for row in profile_rows])
    assert [row.text_probability for row in profile_rows] == pytest.approx(
        expected, abs=1e-3
    )
    assert all(0 <= row.profile_probability <= 1 for row in profile_rows)
