"""Aggregate scored archive posts to find the most suspicious hours, authors and posts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, isnotnull, row_number

from postlens.defaults import LANGUAGE
from postlens.operators.curation import full_text, filter_original_messages
from postlens.operators.sampling import drop_null_text


def select_scorable_posts(messages: DataFrame, language: str = LANGUAGE) -> DataFrame:
    """Select ``id, author_id, day, hour, tweet_text`` for original posts with text in a language."""
    posts = filter_original_messages(messages, language).select(
        "id",
        col("user.id").alias("author_id"),
        "day",
        "hour",
        full_text().alias("tweet_text"),
    )
    return drop_null_text(posts)


def summarize_scores(scored_posts: DataFrame, *by: str) -> DataFrame:
    """Return the post count, flagged count, and mean and max probability per model and group."""
    return scored_posts.groupBy("model_id", *by).agg(
        count("*").alias("n_posts"),
        count_if(col("prediction") == 1).alias("n_flagged"),
        avg("probability").alias("mean_probability"),
        F.max("probability").alias("max_probability"),
    )


def top_posts(scored_posts: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` highest-scoring post ids per model and day, breaking ties by lowest id.

    Posts are ranked by margin because the probability saturates at 1 for large margins. Spark
    applies the rank limit in each task before the shuffle, so a high-volume day causes no skew.
    """
    max_scores = (
        scored_posts.filter(isnotnull("id"))
        .groupBy("model_id", "day", "id")
        .agg(F.max("margin").alias("margin"), F.max("probability").alias("probability"))
    )
    rank_window = Window.partitionBy("model_id", "day").orderBy(desc("margin"), "id")
    ranked = max_scores.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= top_n
    )
    return ranked.select("model_id", "day", "rank", "id", "probability")
