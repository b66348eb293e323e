"""Tests for the toxicity classifier chain and the quality model. The toxic words are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, when

from postlens.llm import network, quality, queries, toxicity
from postlens.llm.linear import SparseRows
from postlens.llm.word_vectors import learn_word_vectors
from postlens.sources.tables import read_table
from tests.llm.samples import (
    make_documents_df,
    edge_case_rows,
    prose,
    with_clashing_columns,
)
from tests.support import query_duckdb, sort_nulls_first, get_physical_plan, rows


def make_single_term_counts(term_ids: np.ndarray) -> toxicity.TermCounts:
    """Build counts for 3,000 one-word texts over 50 terms, assigning ``term_ids`` to the first rows."""
    counts = SparseRows.counting(np.arange(len(term_ids)), term_ids, (3000, 50))
    return toxicity.TermCounts(counts, np.ones(3000))


@pytest.fixture(scope="module")
def chain(spark) -> toxicity.ToxicityChain:
    texts, labels = [], []
    for n in range(600):
        insult, threat = int(n % 7 == 0), int(n % 11 == 0)
        texts.append((n, prose(n, 60) + " Grobnak!" * insult + " zarfling" * threat))
        labels.append((n, insult, threat, insult | threat))
    labels += [(None, 1, 1, 1), (1, None, 0, 0), labels[0]]
    labels_df = spark.createDataFrame(
        labels, "doc_id long, insult int, threat int, toxic int"
    )
    categories = ["insult", "threat", "toxic"]
    return toxicity.train_chain(
        make_documents_df(spark, texts), with_clashing_columns(labels_df), categories
    )


def test_chain_distinguishes_categories_in_unseen_and_long_texts(chain):
    texts = [
        prose(9001),
        prose(9002, 200_000) + " GROBNAK",
        "zarfling " + prose(9003),
        "",
        None,
    ]
    predictions = chain.predict(pa.array(texts)) >= 0.5
    assert predictions.astype(int).tolist() == [
        [0, 0, 0],
        [1, 0, 1],
        [0, 1, 1],
        [0, 0, 0],
        [0, 0, 0],
    ]


def test_chain_stage_can_rely_solely_on_upstream_predictions():
    # Each term is too rare to be a significant predictor of the common second category.
    first_labels = (np.arange(3000) < 300).astype(int)
    second_labels = np.maximum(first_labels, np.arange(3000) % 2)
    term_counts = make_single_term_counts(np.arange(300) // 6)
    _, second_stage = toxicity.fit_chain_stages(
        term_counts, np.column_stack([first_labels, second_labels]), folds=5
    )
    assert not second_stage.term_weights.any() and second_stage.chain_weights[0] > 2


def test_overfit_upstream_stage_gets_low_chain_weight():
    # All rows with the same term fall into the same fold, so held-out terms are unseen in training.
    is_positive = np.arange(3000) < 300
    row_ids = np.arange(300)
    term_counts = make_single_term_counts(row_ids // 30 * 5 + row_ids % 5)
    first_stage, second_stage = toxicity.fit_chain_stages(
        term_counts, np.column_stack([is_positive] * 2).astype(int), folds=5
    )
    assert first_stage.term_weights.all() and second_stage.chain_weights[0] < 0.1


def test_toxicity_handles_edge_case_rows(spark, chain):
    docs_df = make_documents_df(spark, [*edge_case_rows(), (99, "grobnak")])
    scored_df = toxicity.score_toxicity(docs_df, chain)
    expected = [(doc_id, False) for doc_id, _ in edge_case_rows()] + [(99, True)]
    assert rows(scored_df.select("doc_id", "is_toxic")) == sort_nulls_first(expected)
    assert get_physical_plan(scored_df).count("predict(") == 1
    filtered_df = toxicity.drop_toxic(docs_df, chain)
    assert rows(filtered_df) == rows(
        make_documents_df(spark, edge_case_rows())
    ) and "Exchange" not in get_physical_plan(filtered_df)
    assert rows(toxicity.score_toxicity(docs_df.limit(0), chain)) == []


def test_toxicity_on_held_out_labels(spark, large_data):
    docs_df, labels_df = (
        read_table(spark, large_data, name) for name in ("documents", "labels")
    )
    train_labels_df = labels_df.filter(~queries.is_held_out())
    model = toxicity.train_chain(
        docs_df, train_labels_df, cues=toxicity.CATEGORY_KEYWORDS
    )
    held_out_df = toxicity.score_toxicity(docs_df, model).join(
        labels_df.exceptAll(train_labels_df), "doc_id"
    )
    flag_rates = dict(
        held_out_df.groupBy("toxic").agg(avg(col("is_toxic").cast("int"))).collect()
    )
    assert flag_rates[1] > 0.85 and flag_rates[0] < 0.01

    texts = dict(query_duckdb(large_data, "SELECT doc_id, text FROM documents"))
    non_toxic_texts = [
        texts[doc_id]
        for (doc_id,) in rows(held_out_df.filter("toxic = 0").select("doc_id"))
    ]
    long_texts = [
        " ".join(non_toxic_texts[start : start + 50])
        for start in range(0, len(non_toxic_texts), 50)
    ]
    assert (model.predict(pa.array(long_texts))[:, -1] >= 0.5).mean() < 0.15


def test_long_texts_downweight_only_terms_seen_in_non_toxic_texts():
    featurizer = toxicity.LikelihoodRatioFeaturizer(
        np.array([0, 1e-4]), added=np.array([0.3, 0.3]), floor=1e-3
    )
    counts = SparseRows.counting(np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1]), (2, 2))
    features = featurizer.of(toxicity.TermCounts(counts, np.array([20, 100_000])))
    short_features, long_features = features.values.reshape(2, 2)
    assert (
        long_features[0] == short_features[0]
        and long_features[1] < short_features[1] / 100
    )


def test_models_trained_on_empty_input_keep_all_rows(spark):
    docs_df = make_documents_df(spark, edge_case_rows())
    labels_df = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    filtered_df = toxicity.drop_toxic(
        docs_df, toxicity.train_chain(docs_df.limit(0), labels_df)
    )
    assert filtered_df.count() == len(edge_case_rows())
    scored_df = quality.score_quality(
        docs_df, quality.train_quality_model(docs_df.limit(0), labels_df)
    )
    assert {row.score for row in scored_df.collect()} == {0.5}


def test_word_vectors_capture_context_and_are_independent_of_partitioning(spark):
    sentences = [f"the {pet} sleeps" for pet in ("cat", "dog")] + [
        "prices rise quickly"
    ]
    docs_df = make_documents_df(
        spark, enumerate(sentences * 5 + [prose(n) for n in range(20)])
    )
    vectors = learn_word_vectors(docs_df)
    assert np.array_equal(vectors.table, learn_word_vectors(docs_df.coalesce(1)).table)
    cat, dog, rise = vectors.pool(pa.array(["cat", "dog", "rise"]))[
        :, : vectors.table.shape[1]
    ]
    assert cat @ dog == pytest.approx(1) and abs(cat @ rise) < 0.6


def test_quality_model_separates_junk_from_prose_and_handles_edge_cases(spark):
    def make_junk_text(seed: int) -> str:
        words = prose(seed, 40).split()
        return (
            " ".join(f"{w.upper()}!!" for w in words)
            if seed % 2
            else f"{words[1]} " * 80
        )

    texts = [(n, prose(n) if n % 3 else make_junk_text(n)) for n in range(100, 500)]
    docs_df = make_documents_df(spark, texts + edge_case_rows())
    label_rows = [(n, int(n % 3 > 0)) for n in range(100, 400)] + [
        (0, 1),
        (1, None),
        (None, 0),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int")
    model = quality.train_quality_model(docs_df, labels_df, max_examples=250)

    scored_rows = quality.score_quality(docs_df, model).collect()
    assert len(scored_rows) == len(texts) + len(edge_case_rows())
    assert all(0 <= row.score <= 1 for row in scored_rows)
    scores = dict(scored_rows)
    assert [scores[n] >= 0.5 for n in range(400, 500)] == [
        n % 3 > 0 for n in range(400, 500)
    ]
    assert scores[0] == scores[1] == scores[2] and scores[5] == scores[6]
    filtered_df = quality.drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert filtered_df.count() == sum(row.score >= 0.5 for row in scored_rows)


def test_quality_on_held_out_labels(spark, large_data):
    labels_df = read_table(spark, large_data, "labels")
    held_out_df = (
        queries.quality_scores(spark, large_data)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    acceptance_rates = dict(
        held_out_df.groupBy("quality").agg(avg("predicted")).collect()
    )
    assert acceptance_rates[1] > 0.99 and acceptance_rates[0] < 0.03


def test_held_out_labels_do_not_influence_quality_scores(spark, tmp_path, small_data):
    flipped_label = when(queries.is_held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels_df = read_table(spark, small_data, "labels").withColumn(
        "quality", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{small_data}/documents.parquet")
    expected = rows(queries.quality_scores(spark, small_data))
    assert rows(queries.quality_scores(spark, str(tmp_path))) == expected


def test_network_learns_xor():
    points = np.random.default_rng(0).choice([-1.0, 1.0], (400, 2))
    target = (points[:, 0] != points[:, 1]).astype(int)
    model = network.fit_network(points, target, hidden=16, steps=1000, seed=0)
    assert np.array_equal(model.probabilities(points) > 0.5, target)


def test_calibration_corrects_overconfidence():
    rng = random.Random(0)
    logits = np.linspace(-4, 4, 20_000)
    target = np.array(
        [rng.random() < 1 / (1 + np.exp(-logit)) for logit in logits], int
    )
    layers = np.array([[1.0, -1.0]]), np.zeros(2), np.array([3.0, -3.0]), np.zeros(1)
    overconfident_model = network.Network(np.zeros(1), np.ones(1), *layers)
    assert network.calibrate(
        overconfident_model, logits[:, None], target
    ).temperature == pytest.approx(3, 0.06)
