"""Tests for encoders, detector persistence and scoring. All posts are synthetic."""

import numpy as np
import onnxruntime
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.linalg import Vectors
from pyspark.ml.tuning import TrainValidationSplit
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from postlens.commands import import_model
from postlens.ml import encoders, store
from postlens.ml.detector import Detector, score
from postlens.ml.encoders import (
    CustomEncoder,
    NormalizingEncoder,
    ProfileEncoder,
    StoredVectors,
    TokenEncoder,
    TransformerEncoder,
    embed,
)
from postlens.ml.encodings import Classifier
from postlens.operators.normalization import Normalizer
from postlens.plans.training import encode_examples
from postlens.queries import sql_terms
from postlens.queries.text import embed_text_transformer
from postlens.queries.training import export_model, train_normalized_detector
from tests import brute_force, tiny_transformer
from tests.support import query_duckdb, rows, values

TEXTS_SQL = "SELECT post_id, tweet_text FROM labelled_posts"


def posts(spark, *texts):
    return spark.createDataFrame([(text,) for text in texts], "tweet_text string")


def random_detector(encoder) -> Detector:
    weights = np.random.default_rng(1).normal(size=encoder.size) / 10
    return Detector(encoder, Classifier(0.1, tuple(weights.tolist()), 0.7, 0.01, 50000))


def length_encoder() -> CustomEncoder:
    return CustomEncoder(
        "length", lambda: lambda texts: [[len(text), 1] for text in texts], size=2
    )


@pytest.fixture(scope="module")
def network(tmp_path_factory) -> str:
    return tiny_transformer.write(tmp_path_factory.mktemp("network"))


def test_token_features_are_sparse_vectors(spark):
    active_features = dict.fromkeys(brute_force.positions("a b"), 1.0)
    assert values(
        embed(posts(spark, "b a a", "!", None), TokenEncoder()), "features"
    ) == [
        Vectors.sparse(768, active_features),
        Vectors.sparse(768, {}),
        None,
    ]


def test_custom_encoder_applies_function_and_validates_shape(spark):
    actual = values(embed(posts(spark, "abc", "", None), length_encoder()), "features")
    assert actual == [Vectors.dense(3, 1), Vectors.dense(0, 1), None]
    wrong_size_encoder = CustomEncoder("narrow", length_encoder().load, size=3)
    with pytest.raises(Exception, match="expected 1 x 3 values"):
        embed(posts(spark, "a"), wrong_size_encoder).collect()


def test_transformer_returns_first_token_hidden_state(spark, network):
    posts_df = posts(spark, "ak ILIK", "", None, "ak ILIK").coalesce(1)
    cased = values(TransformerEncoder(network).encode(posts_df), "encoding")
    uncased = values(
        TransformerEncoder(f"file:{network}", uncased=True).encode(posts_df), "encoding"
    )
    assert (
        cased[0]
        == cased[3]
        == pytest.approx(
            tiny_transformer.expected_hidden_state("ak", "[UNK]"), abs=1e-6
        )
    )
    assert (
        cased[1] == pytest.approx(tiny_transformer.expected_hidden_state(), abs=1e-6)
        and cased[2] is None
    )
    assert uncased[0] == pytest.approx(
        tiny_transformer.expected_hidden_state("ak", "ılık"), abs=1e-6
    )


def test_transformer_averages_windows_of_long_text(spark, network):
    encoder = TransformerEncoder(network, max_tokens=5)
    (actual,) = values(encoder.encode(posts(spark, "ak " * 6 + "ılık")), "encoding")
    full_window_state = tiny_transformer.expected_hidden_state("ak", "ak", "ak")
    last_window_state = tiny_transformer.expected_hidden_state("ılık")
    assert actual == pytest.approx(
        (5 * full_window_state + 5 * full_window_state + 3 * last_window_state) / 13,
        abs=1e-6,
    )


def test_stored_transformers_match_onnxruntime_on_edge_cases(
    spark, tmp_path, awkward_data, small_data
):
    for table, source in {
        "labelled_posts": awkward_data,
        "encoder_models": small_data,
    }.items():
        (tmp_path / f"{table}.parquet").symlink_to(f"{source}/{table}.parquet")
    actual = {
        row[:2]: row.features
        for row in embed_text_transformer(spark, tmp_path).collect()
    }
    texts = query_duckdb(tmp_path, f"{TEXTS_SQL} WHERE tweet_text NOTNULL")
    assert len(actual) == 2 * len(texts)
    for name, *artifacts in query_duckdb(
        tmp_path, "SELECT encoder, tokenizer, network FROM encoder_models"
    ):
        tokenizer, session = Tokenizer.from_str(
            artifacts[0]
        ), onnxruntime.InferenceSession(artifacts[1])
        for post_id, text in texts:
            cls_id, *ids, sep_id = tokenizer.encode(text).ids
            windows = [
                [cls_id, *ids[start : start + 510], sep_id]
                for start in range(0, len(ids) or 1, 510)
            ]
            inputs = [
                {"input_ids": [ids], "attention_mask": [[1] * len(ids)]}
                for ids in windows
            ]
            states = [session.run(None, input_feed)[0][0, 0] for input_feed in inputs]
            expected = np.average(states, 0, list(map(len, windows)))
            assert np.allclose(actual[post_id, name], expected, atol=1e-4)


@pytest.mark.parametrize("posts_per_core", [20, 60])
def test_transformer_partition_size_stays_constant_as_input_grows(
    spark, tmp_path, small_data, network, monkeypatch, posts_per_core
):
    monkeypatch.setattr(encoders, "_TASK_TEXT_BYTES", 2000)
    n_posts = posts_per_core * spark.sparkContext.defaultParallelism
    columns = (
        "id AS post_id",
        "repeat('ak ', 30) AS tweet_text",
        "1 AS label",
        "'train' AS split",
    )
    posts_df = spark.range(n_posts, numPartitions=1).selectExpr(*columns)
    posts_df.write.parquet(f"{tmp_path}/labelled_posts.parquet")
    (tmp_path / "encoder_models.parquet").symlink_to(
        f"{small_data}/encoder_models.parquet"
    )

    embedded_df = embed_text_transformer(spark, tmp_path).filter("encoder = 'cased'")
    examples_df = encode_examples(
        posts_df, NormalizingEncoder(Normalizer(), TransformerEncoder(network))
    )
    for encoded_df in (embedded_df, examples_df):
        partition_sizes = values(
            encoded_df.groupBy(spark_partition_id()).count(), "count"
        )
        assert partition_sizes == [20] * (n_posts // 20)


def test_saved_normalizing_transformer_detector_scores_raw_posts(spark, small_data):
    scored = train_normalized_detector(spark, small_data).collect()
    texts = query_duckdb(small_data, f"{TEXTS_SQL} WHERE tweet_text <> ''")
    lexicon = brute_force.build_lexicon(
        query_duckdb(small_data, "FROM spelling_lexicon")
    )
    expected = [
        (post_id, brute_force.normalize(text, lexicon)) for post_id, text in texts
    ]
    assert sorted((row.post_id, row.normalized) for row in scored) == sorted(expected)
    probability_by_text = {row.normalized: row.probability for row in scored}
    assert all(
        abs(row.probability - probability_by_text[row.normalized]) < 1e-4
        for row in scored
    )
    assert (
        brute_force.auc((r.label, r.probability) for r in scored if r.split == "test")
        > 0.7
    )


def test_mllib_export_preserves_parameters_and_scores(spark, tmp_path, awkward_data):
    export_model(spark, awkward_data, str(tmp_path))
    exports = sorted(export_model(spark, awkward_data, str(tmp_path)).collect())
    saved_models_sql = (
        "SELECT model_id, encoder, threshold, intercept, coefficients FROM saved_models"
    )
    assert [row[:5] for row in exports] == sorted(
        query_duckdb(awkward_data, saved_models_sql)
    )

    texts = query_duckdb(
        awkward_data, "SELECT tweet_text FROM labelled_posts WHERE tweet_text NOTNULL"
    )
    dense_scores = query_duckdb(
        awkward_data, f"SELECT model_id, probability FROM {sql_terms.SCORED_VECTORS}"
    )
    for row in exports:
        expected = [
            probability
            for model_id, probability in dense_scores
            if model_id == row.model_id
        ]
        if preprocess := {"cased": str, "uncased": brute_force.fold}.get(row.encoder):
            expected = [
                brute_force.probability(preprocess(text), *row[3:5])
                for (text,) in texts
            ]
        assert row.n_scored == len(expected)
        assert row.n_flagged == sum(
            probability > row.threshold for probability in expected
        )
        assert row.mean_probability == pytest.approx(np.mean(expected))


def test_profile_feature_indices_are_sorted_unique_and_in_range(spark, awkward_data):
    posts_df = spark.read.parquet(f"{awkward_data}/labelled_posts.parquet")
    for row in ProfileEncoder().encode(posts_df).collect():
        assert (row.encoding is None) == (row.tweet_text is None)
        if row.encoding is not None:
            assert row.encoding == sorted(
                set(row.encoding) & set(range(ProfileEncoder().size))
            )


def test_margin_is_independent_of_batch_position(spark):
    vector = np.random.default_rng(2).normal(size=768).astype(np.float32)
    features_df = spark.createDataFrame(
        [(vector.tolist(),), (None,)] * 101, "features array<float>"
    )
    detector = random_detector(StoredVectors())
    margins = values(score(features_df.coalesce(1), [detector]), "margin")
    assert margins == [margins[0], None] * 101
    assert margins[0] == pytest.approx(
        0.1 + vector @ np.array(detector.classifier.coefficients)
    )


@pytest.mark.parametrize("kind", ["uncased", "normalized", "transformer", "custom"])
def test_save_load_round_trip_preserves_scores(spark, tmp_path, network, kind):
    lexicon_df = spark.createDataFrame([("ilik", "ak")], ["variant", "standard"])
    transformer = TransformerEncoder(network, uncased=True, max_tokens=4)
    encoder = {
        "uncased": TokenEncoder(uncased=True, size=100),
        "normalized": NormalizingEncoder(
            Normalizer(form="NFKD", lexicon=lexicon_df), transformer
        ),
        "transformer": transformer,
        "custom": length_encoder(),
    }[kind]
    detector = random_detector(encoder)
    path = str(tmp_path / "model")
    store.save_detector(spark, detector, path)
    # Saving a detector back to the path it was loaded from must also be lossless.
    store.save_detector(
        spark, store.load_detector(spark, path, [length_encoder()]), path
    )
    loaded = store.load_detector(spark, path, [length_encoder()])

    posts_df = posts(spark, "AK ilik ILIK ak", "", None)
    assert (
        loaded.classifier == detector.classifier and loaded.encoder.name == encoder.name
    )
    assert rows(score(posts_df, [loaded])) == rows(score(posts_df, [detector]))


def test_rejects_missing_or_mismatched_encoder(spark, tmp_path):
    path = str(tmp_path / "model")
    store.save_detector(spark, random_detector(length_encoder()), path)
    with pytest.raises(ValueError, match="needs the custom encoder 'length'"):
        store.load_detector(spark, path)
    with pytest.raises(ValueError, match="built-in"):
        store.save_detector(spark, random_detector(CustomEncoder("cased", list)), path)
    with pytest.raises(ValueError, match="coefficients"):
        Detector(TokenEncoder(), Classifier(0.0, (1.0,)))


@pytest.mark.parametrize("page_size", [1, 2])
def test_paginated_scoring_applies_all_models(spark, awkward_data, page_size):
    posts_df = posts(spark, "düz", "Ileti")
    path = f"{awkward_data}/saved_models.parquet"
    paged_df = store.score_with_saved_models(
        posts_df, path, ["cased", "uncased"], page_size=page_size
    )
    assert len(rows(paged_df)) == 6
    assert rows(paged_df) == rows(
        store.score_with_saved_models(posts_df, path, ["cased", "uncased"])
    )
    assert (
        store.score_with_saved_models(posts_df, path, ["no such encoder"]).count() == 0
    )


def test_imports_tuned_mllib_model(spark, tmp_path):
    # MLlib cannot apply a freshly fitted model in a session that has observed metrics.
    session = spark.newSession()
    text_expr = "concat(id % 2, ' ', id % 7) AS tweet_text"
    posts_df = session.range(60, numPartitions=1).selectExpr(
        "id % 2 AS label", text_expr
    )
    examples_df = embed(posts_df, TokenEncoder())
    regression = LogisticRegression()
    tuned_model = TrainValidationSplit(
        estimator=Pipeline(stages=[regression]),
        estimatorParamMaps=[{regression.regParam: 0.1, regression.threshold: 0.7}],
        evaluator=BinaryClassificationEvaluator(),
    ).fit(examples_df)
    tuned_model.save(str(tmp_path / "tuned"))

    detector = Detector(
        TokenEncoder(), store.load_mllib_classifier(str(tmp_path / "tuned"))
    )
    expected_rows = tuned_model.transform(examples_df).collect()
    for actual, expected in zip(
        score(posts_df, [detector]).collect(), expected_rows, strict=True
    ):
        assert actual.probability == pytest.approx(expected.probability[1], abs=1e-12)
        assert actual.prediction == expected.prediction

    import_model(
        spark, str(tmp_path / "tuned"), "/models/bert", str(tmp_path / "imported")
    )
    imported = store.load_detector(spark, str(tmp_path / "imported"))
    assert imported == Detector(TransformerEncoder("/models/bert"), detector.classifier)
