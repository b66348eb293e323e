"""Experiments that measure which factors affect detector quality. No models are saved.

Unless noted, they take labelled posts with ``post_id, label, tweet_text``.
"""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, concat_ws, count, isnotnull

from postlens.defaults import SEED
from postlens.ml.detector import Detector, score
from postlens.ml.encoders import Encoder, ProfileEncoder, TokenEncoder
from postlens.ml.encodings import Classifier
from postlens.ml.fitting import LogisticTrainer
from postlens.operators.sampling import (
    TRAIN,
    ClassSampler,
    assign_split,
    with_post_ids,
    drop_null_text,
)
from postlens.plans.training import (
    balanced_split,
    encode_examples,
    evaluate,
    score_examples,
)
from postlens.sources.tables import create_small_table
from postlens.workspace import materialize, map_concurrently

REG_PARAM = 0.01
CLASS_SIZE_LIMITS = (100, 1000, 10000, 0)

_EVALUATION_SCHEMA = (
    "n_test bigint, train_accuracy double, test_accuracy double, weighted_f1 double,"
    " test_auc double"
)


def compare_encoders(
    posts: DataFrame,
    encoders: Sequence[Encoder],
    reg_param: float = REG_PARAM,
    seed: int = SEED,
) -> DataFrame:
    """Return one row of metrics per encoder, using the same balanced train/test split for all."""
    spark, posts = posts.sparkSession, drop_null_text(posts)
    sampler = ClassSampler(posts, seed=seed)
    posts = posts.withColumn("split", balanced_split(sampler, seed=seed))

    def evaluate_encoder(encoder: Encoder) -> dict:
        examples = encode_examples(posts, encoder)
        evaluation = evaluate(
            score_examples(examples, _fit_classifier(examples, encoder, reg_param))
        )
        return {
            "encoder": encoder.name,
            "n_used": 2 * sampler.balanced_size(),
        } | asdict(evaluation)

    rows = map_concurrently(spark, evaluate_encoder, encoders)
    return create_small_table(
        spark, rows, f"encoder string, n_used bigint, {_EVALUATION_SCHEMA}"
    )


def learning_curve(
    posts: DataFrame,
    encoder: Encoder = TokenEncoder(),
    limits: Sequence[int] = CLASS_SIZE_LIMITS,
    reg_param: float = REG_PARAM,
    seed: int = SEED,
) -> DataFrame:
    """Return one row of metrics per class size limit, where 0 means no limit.

    The samples are nested, so only the largest is encoded.
    """
    spark = posts.sparkSession
    posts = drop_null_text(posts)
    sampler = ClassSampler(posts, seed=seed)
    largest_limit = max(limits, key=sampler.balanced_size)
    split = balanced_split(sampler, largest_limit, seed)
    encoded = encode_examples(posts.withColumn("split", split), encoder)

    def evaluate_limit(limit: int) -> dict:
        n_per_class = sampler.balanced_size(limit)
        examples = (
            encoded
            if limit == largest_limit
            else encoded.filter(sampler.keep(n_per_class))
        )
        evaluation = evaluate(
            score_examples(examples, _fit_classifier(examples, encoder, reg_param))
        )
        return {"n_per_class": n_per_class} | asdict(evaluation)

    # Limits above the minority class size yield the same sample, so deduplicate by sample size.
    limit_by_size = {
        sampler.balanced_size(limit): limit for limit in [*limits, largest_limit]
    }
    results_by_size = dict(
        zip(
            limit_by_size,
            map_concurrently(spark, evaluate_limit, limit_by_size.values()),
        )
    )
    rows = [
        {"row_limit": limit} | results_by_size[sampler.balanced_size(limit)]
        for limit in limits
    ]
    return create_small_table(
        spark, rows, f"row_limit int, n_per_class bigint, {_EVALUATION_SCHEMA}"
    )


def evaluate_account_holdout(
    posts: DataFrame,
    encoder: Encoder = TokenEncoder(),
    reg_param: float = REG_PARAM,
    seed: int = SEED,
) -> DataFrame:
    """Split ``label, account, tweet_text`` by account and return each account's mean probability.

    Splitting by post leaks authors from the train set into the test set. Holding out whole
    accounts measures performance on unseen authors, as in production.
    """
    split = assign_split(concat_ws(":", "label", "account"), seed=seed)
    posts = (
        drop_null_text(posts).filter(isnotnull("account")).withColumn("split", split)
    )
    train_posts = posts.filter(col("split") == TRAIN).select(
        "label", "split", "tweet_text"
    )
    train_posts = materialize(with_post_ids(train_posts))
    sampler = ClassSampler(train_posts, seed=seed)
    examples = encode_examples(
        train_posts.filter(sampler.keep(sampler.balanced_size())), encoder
    )
    detector = Detector(encoder, _fit_classifier(examples, encoder, reg_param))
    return (
        score(posts, [detector])
        .groupBy("label", "account", "split")
        .agg(count("*").alias("n_posts"), avg("probability").alias("mean_probability"))
        .select("label", "account", "n_posts", "split", "mean_probability")
    )


def compare_profile_features(
    posts: DataFrame, reg_param: float = REG_PARAM, seed: int = SEED
) -> DataFrame:
    """Score canonical posts with and without author profile features, on the same balanced split.

    Adds ``split``, ``text_probability`` and ``profile_probability``.
    """
    spark, posts = posts.sparkSession, drop_null_text(posts)
    posts = posts.withColumn(
        "split", balanced_split(ClassSampler(posts, seed=seed), seed=seed)
    )
    encoders = {
        "text_probability": TokenEncoder(),
        "profile_probability": ProfileEncoder(),
    }

    def fit_detector(encoder: Encoder) -> Detector:
        return Detector(
            encoder,
            _fit_classifier(encode_examples(posts, encoder), encoder, reg_param),
        )

    scored = posts
    for output_column, detector in zip(
        encoders, map_concurrently(spark, fit_detector, encoders.values())
    ):
        scored = score(scored, [detector]).select(
            *scored.columns, col("probability").alias(output_column)
        )
    return scored


def _fit_classifier(
    examples: DataFrame, encoder: Encoder, reg_param: float
) -> Classifier:
    return (
        LogisticTrainer(examples.filter(col("split") == TRAIN), encoder.size)
        .fit(reg_param)
        .classifier
    )
