"""Queries that count, downsample, balance and split the labelled posts."""

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import sampling
from postlens.sources.tables import read_table


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts with non-null text per class, and report the target size for balancing."""
    return sampling.class_counts(read_table(spark, data_dir, "labelled_posts"))


CLASS_COUNTS_SQL = """
    SELECT count(tweet_text) FILTER (label = 1) AS n_pos,
           count(tweet_text) FILTER (label = 0) AS n_neg,
           least(n_pos, n_neg) AS n_min, count(*) - count(tweet_text) AS n_dropped
    FROM labelled_posts"""


def limit_posts(spark: SparkSession, data_dir: str, limit: int = 500) -> DataFrame:
    """Mark at most ``limit`` posts per class as ``kept`` to reduce training cost."""
    capped = sampling.limit_classes(_read_posts_with_text(spark, data_dir), limit)
    return capped.select("post_id", "label", "n_kept", "kept")


def balance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark a sample of each class as ``kept``, sized to match the minority class."""
    balanced = sampling.balance_classes(_read_posts_with_text(spark, data_dir))
    return balanced.select("post_id", "label", "n_min", "kept")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split posts about 75/25 into train and test, keeping duplicate texts in the same split."""
    split_col = sampling.assign_split("tweet_text").alias("split")
    return _read_posts_with_text(spark, data_dir).select("post_id", "label", split_col)


def _read_posts_with_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.drop_null_text(read_table(spark, data_dir, "labelled_posts"))
