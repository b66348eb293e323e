"""Queries for training, tuning and comparing classifiers."""

from dataclasses import asdict, replace

from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import TrainValidationSplitModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, lit

from postlens.defaults import REG_PARAMS
from postlens.ml import export
from postlens.ml.detector import Detector, score
from postlens.ml.encoders import NormalizingEncoder, StoredVectors, TokenEncoder, embed
from postlens.ml.encodings import ENCODING, is_valid_vector
from postlens.ml.fitting import LogisticTrainer, tune
from postlens.ml.store import load_detector, save_detector
from postlens.operators import curation
from postlens.operators.sampling import drop_null_text
from postlens.plans import experiments, training
from postlens.queries.text import lexicon_normalizer
from postlens.sources.tables import read_table, create_small_table, table_path
from postlens.workspace import materialize, new_folder_path, map_concurrently


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a balanced, split and encoded training set, and return row counts by label."""
    output_path = new_folder_path(spark, "training-set")
    return training.build_training_set(
        _posts(spark, data_dir), TokenEncoder(), output_path
    )


def raw_to_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a detector from the raw dumps and archive, and return one row of metrics."""
    report = training.raw_to_detector(
        read_table(spark, data_dir, "flagged_posts"),
        read_table(spark, data_dir, "archive_posts"),
        new_folder_path(spark, "detector"),
    ).report
    schema = (
        "n_pos bigint, n_neg bigint, n_used bigint, n_test bigint, reg_param double,"
        " train_accuracy double, test_accuracy double, weighted_f1 double, test_auc double"
    )
    return create_small_table(
        spark, [asdict(report) | asdict(report.evaluation)], schema
    )


def train_normalized_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on normalised, transformer-embedded posts, and score raw texts with the saved model."""
    table_paths = (
        table_path(data_dir, name) for name in ("encoder_models", "spelling_lexicon")
    )
    encoder = training.choose_encoder(spark, True, *table_paths)
    posts = _posts(spark, data_dir).filter(col("tweet_text") != "")
    folder = new_folder_path(spark, "detector")
    run = training.train_on_posts(
        posts, encoder, f"{folder}/model", f"{folder}/roc.txt"
    )
    loaded = load_detector(spark, f"{folder}/model")
    scored_df = loaded.encoder.normalizer.apply(
        replace(run, detector=loaded).scored_posts()
    )
    return scored_df.select("post_id", "label", "normalized", *training.OUTCOME_COLUMNS)


def fit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a classifier to convergence on the stored embeddings for each regularisation parameter.

    Returns no rows if either class is missing.
    """
    trainer = LogisticTrainer(_load_stored_examples(spark, data_dir))
    results = map_concurrently(
        spark, trainer.fit, REG_PARAMS if trainer.has_both_classes else ()
    )
    rows = [
        asdict(result.classifier)
        | {"n_rows": trainer.n_rows, "objective": result.objective}
        for result in results
    ]
    schema = (
        "reg_param double, n_rows bigint, objective double, intercept double,"
        " coefficients array<double>"
    )
    return create_small_table(spark, rows, schema)


def tune_classifier(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Grid search 18 configurations on the stored embeddings and save the refitted best model."""
    tuning = tune(_load_stored_examples(spark, data_dir), "vector_id")
    best_detector = Detector(StoredVectors(), tuning.classifier)
    save_detector(
        spark, best_detector, model_path or new_folder_path(spark, "tuned-model")
    )
    rows = [
        asdict(trial) | {"is_best": trial is tuning.best} for trial in tuning.trials
    ]
    schema = (
        "reg_param double, max_iter int, threshold double, auc double, is_best boolean"
    )
    return create_small_table(spark, rows, schema)


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every post with a newly fitted detector before and after saving and reloading it.

    The save overwrites a detector with different settings, none of which should carry over.
    """
    posts = drop_null_text(_posts(spark, data_dir))
    encoder = TokenEncoder(uncased=True)
    examples = materialize(encoder.encode(posts).select("label", ENCODING))
    fitted = Detector(
        encoder, LogisticTrainer(examples).fit(reg_param=0.01, threshold=0.7).classifier
    )
    path = new_folder_path(spark, "model")
    save_detector(
        spark, Detector(TokenEncoder(), replace(fitted.classifier, threshold=0.5)), path
    )
    save_detector(spark, fitted, path)
    loaded = load_detector(spark, path)

    baseline_df = score(posts, [fitted]).withColumnRenamed(
        "probability", "probability_before"
    )
    return score(baseline_df, [loaded]).select(
        "post_id",
        "label",
        lit(loaded.encoder.name).alias("encoder"),
        lit(loaded.classifier.threshold).alias("threshold"),
        "probability_before",
        col("probability").alias("probability_after"),
    )


def export_model(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Export every saved model, reload it using only MLlib, and summarise its predictions.

    Dense models score the stored vectors and token models score the labelled posts. Other models
    score no rows.
    """
    vectors = read_table(spark, data_dir, "post_vectors", spread=True)
    posts = drop_null_text(_posts(spark, data_dir))
    inputs = {
        "dense": embed(vectors.filter(is_valid_vector("features")), StoredVectors()),
        "cased": embed(posts, TokenEncoder()),
        "uncased": embed(posts, TokenEncoder(uncased=True)),
    }

    def evaluate_export(path: str) -> dict:
        model = TrainValidationSplitModel.load(path)
        (lr_model,) = model.bestModel.stages
        settings = spark.read.parquet(f"{path}/{export.ENCODER_FOLDER}").first()
        features = inputs.get(settings.encoder, inputs["dense"].limit(0)).select(
            "features"
        )
        positive_probability = vector_to_array(col("probability"))[1].alias(
            "likelihood"
        )
        scored_df = model.transform(features).select(positive_probability)
        summary_df = scored_df.agg(
            count("*").alias("n_scored"),
            count_if(col("likelihood") > lr_model.getThreshold()).alias("n_flagged"),
            avg("likelihood").alias("mean_probability"),
        )
        return {
            **settings.asDict(),
            **summary_df.first().asDict(),
            "threshold": lr_model.getThreshold(),
            "intercept": lr_model.intercept,
            "coefficients": lr_model.coefficients.toArray().tolist(),
        }

    models_path = table_path(data_dir, "saved_models")
    paths = export.export_model(
        spark, models_path, output_path or new_folder_path(spark, "exports")
    )
    schema = (
        "model_id bigint, encoder string, threshold double, intercept double,"
        " coefficients array<double>, n_scored bigint, n_flagged bigint, mean_probability double"
    )
    return create_small_table(
        spark, map_concurrently(spark, evaluate_export, paths), schema
    )


def compare_encoders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare classifiers trained on cased, uncased and normalised text."""
    normalizing_encoder = NormalizingEncoder(lexicon_normalizer(spark, data_dir))
    encoders = [TokenEncoder(), TokenEncoder(uncased=True), normalizing_encoder]
    results = experiments.compare_encoders(_posts(spark, data_dir), encoders)
    return results.select(
        "encoder", "n_used", "n_test", "test_auc", "test_accuracy", "weighted_f1"
    )


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return classifier metrics for increasing numbers of posts per class."""
    return experiments.learning_curve(_posts(spark, data_dir)).drop("weighted_f1")


def account_holdout_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 75% of the accounts from both sources, then score every account."""
    flagged_df = curation.build_flagged_corpus(
        read_table(spark, data_dir, "flagged_posts", spread=True),
        keep=[col("userid").alias("account")],
    )
    verified_df = curation.build_verified_corpus(
        read_table(spark, data_dir, "archive_posts", spread=True),
        keep=[col("user.id").cast("string").alias("account")],
    )
    return experiments.evaluate_account_holdout(
        curation.union_with_labels(flagged_df, verified_df)
    )


def train_profile_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's predicted probability with and without author profile features."""
    scored_df = experiments.compare_profile_features(_posts(spark, data_dir))
    return scored_df.select(
        "post_id", "label", "split", "text_probability", "profile_probability"
    )


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labelled_posts", spread=True)


def _load_stored_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors = read_table(spark, data_dir, "post_vectors", spread=True)
    valid_df = vectors.filter(is_valid_vector("features"))
    return materialize(
        valid_df.select("vector_id", "label", col("features").alias(ENCODING))
    )
