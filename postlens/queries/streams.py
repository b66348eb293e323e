"""Streaming queries over the tables. Each processes all available data and returns its output.

Pass the same ``folder`` again to resume from the checkpoint and process only newly added files.
"""

from pyspark.sql import DataFrame, SparkSession

from postlens.queries import sql_terms as terms
from postlens.schemas import ACCOUNT_KEY
from postlens.sources.csv_files import read_canonical
from postlens.sources.tables import stream_table, table_path
from postlens.streaming import corpora, counts
from postlens.workspace import new_folder_path


def stream_verified_posts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Append incoming archive posts by verified authors to the canonical corpus."""
    output_dir, checkpoint_dir = _output_and_checkpoint_paths(spark, folder)
    messages = stream_table(spark, data_dir, "archive_posts")
    corpora.stream_verified_posts(
        messages, output_dir, checkpoint_dir
    ).awaitTermination()
    return read_canonical(spark, output_dir)


VERIFIED_CORPUS_SQL = terms.csv_roundtrip(
    f"SELECT {terms.MESSAGE_CANONICAL_COLUMNS} FROM archive_posts WHERE {terms.IS_VERIFIED}"
)


def stream_score_posts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Score incoming archive posts with the saved cased models."""
    output_dir, checkpoint_dir = _output_and_checkpoint_paths(spark, folder)
    messages = stream_table(spark, data_dir, "archive_posts")
    models_path = table_path(data_dir, "saved_models")
    query = corpora.stream_scores(
        messages, models_path, output_dir, checkpoint_dir, encoders=["cased"]
    )
    query.awaitTermination()
    scores = spark.read.schema(corpora.SCORE_SCHEMA).parquet(output_dir)
    return scores.select("model_id", "id", "probability", "prediction")


POST_SCORES_SQL = (
    f"SELECT model_id, id, probability, prediction FROM {terms.SCORED_MESSAGES}"
)


def stream_hourly_counts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain hourly archive post counts by event time, updating them as late posts arrive."""
    output_dir, checkpoint_dir = _output_and_checkpoint_paths(spark, folder)
    messages = stream_table(spark, data_dir, "archive_posts")
    counts.stream_hourly_counts(messages, output_dir, checkpoint_dir).awaitTermination()
    return counts.hourly_counts_table(output_dir).read(spark)


HOURLY_COUNTS_SQL = rf"""
    WITH timed AS (
        SELECT *, strftime(try_strptime(created_at[5:20] || created_at[27:], '%b %d %H:%M:%S %Y')
                           - to_minutes((created_at[21] || '1')::INT
                                        * (60 * created_at[22:23]::INT + created_at[24:25]::INT)),
                           '%Y-%m-%d %H:00') AS posted_hour
        FROM archive_posts
        WHERE regexp_full_match(created_at, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z][a-z] '
            || '\d\d \d\d:\d\d:\d\d [+-]((0\d|1[0-7])[0-5]\d|1800) \d{{4}}'))
    SELECT posted_hour, count(*) AS n_posts, count(*) FILTER ({terms.IS_ORIGINAL}) AS n_kept,
           count(*) FILTER ({terms.IS_VERIFIED}) AS n_verified,
           count(*) FILTER ('2020-01-' || day || ' ' || hour || ':00' > posted_hour) AS n_late
    FROM timed GROUP BY posted_hour HAVING count(posted_hour) > 0"""


def stream_posts_per_account(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally update post counts per flagged account as dump records arrive."""
    output_dir, checkpoint_dir = _output_and_checkpoint_paths(spark, folder)
    records = stream_table(spark, data_dir, "flagged_posts").select(
        *ACCOUNT_KEY, "source_file"
    )
    counts.stream_posts_per_account(
        records, output_dir, checkpoint_dir
    ).awaitTermination()
    return counts.account_counts_table(output_dir).read(spark)


ACCOUNT_TOTALS_SQL = """
    SELECT userid, account_creation_date, count(*) AS n_posts,
           min(source_file) AS first_file, max(source_file) AS last_file
    FROM flagged_posts GROUP BY ALL"""


def _output_and_checkpoint_paths(
    spark: SparkSession, folder: str | None
) -> tuple[str, str]:
    folder = folder or new_folder_path(spark, "stream")
    return f"{folder}/output", f"{folder}/checkpoint"
