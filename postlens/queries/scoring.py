"""Queries that score posts with the saved text classifiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from postlens.ml.store import score_with_saved_models
from postlens.operators import suspects
from postlens.plans import scoring
from postlens.queries import sql_terms as terms
from postlens.sources.tables import read_table, table_path
from postlens.workspace import new_folder_path


def score_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each post is from a flagged account, per saved text model."""
    posts = read_table(spark, data_dir, "labelled_posts", spread=True).drop("label")
    scored = score_with_saved_models(
        posts, table_path(data_dir, "saved_models"), ["cased", "uncased"]
    )
    return scored.select("model_id", "post_id", "probability")


def score_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write scores for all original archive posts and count positive predictions per hour."""
    hourly_summary = scoring.score_archive(
        read_table(spark, data_dir, "archive_posts", spread=True),
        table_path(data_dir, "saved_models"),
        new_folder_path(spark, "scores"),
        encoders=["cased"],
    )
    return hourly_summary.drop("max_probability")


SCORE_ARCHIVE_SQL = f"""
    SELECT model_id, day, hour, count(*) AS n_posts, sum(prediction)::BIGINT AS n_flagged,
           avg(probability) AS mean_probability
    FROM {terms.SCORED_MESSAGES} GROUP BY ALL"""


def score_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate post scores per archive author to measure similarity to flagged accounts."""
    scored = _score_messages(spark, data_dir).filter(isnotnull("author_id"))
    return suspects.summarize_scores(scored, "author_id")


SCORE_AUTHORS_SQL = f"""
    SELECT model_id, author_id, count(*) AS n_posts, sum(prediction)::BIGINT AS n_flagged,
           avg(probability) AS mean_probability, max(probability) AS max_probability
    FROM {terms.SCORED_MESSAGES} WHERE author_id IS NOT NULL GROUP BY ALL"""


def top_scored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-scoring posts per model and archive day."""
    return suspects.top_posts(_score_messages(spark, data_dir))


TOP_SCORED_POSTS_SQL = f"""
    SELECT model_id, day,
           row_number() OVER (PARTITION BY model_id, day ORDER BY max(margin) DESC, id)::INT
               AS rank,
           id, max(probability) AS probability
    FROM {terms.SCORED_MESSAGES} WHERE id IS NOT NULL GROUP BY model_id, day, id
    QUALIFY rank <= 20"""


def _score_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = suspects.select_scorable_posts(
        read_table(spark, data_dir, "archive_posts", spread=True)
    )
    return score_with_saved_models(
        posts, table_path(data_dir, "saved_models"), ["cased"]
    )
