"""Queries that write tables in the formats exchanged between jobs and return what was written."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json, xxhash64

from postlens.functions.strings import clean_line
from postlens.operators.curation import project_canonical
from postlens.operators.messages import parse_messages
from postlens.operators.sampling import drop_null_text
from postlens.plans.extraction import backfill_flagged_corpus, months_between
from postlens.plans.training import load_corpora
from postlens.queries import sql_terms as terms
from postlens.schemas import FLAGGED, LABELS, POST_FIELDS, VERIFIED
from postlens.sources.archive import read_hourly_json, write_hourly_json
from postlens.sources.csv_files import read_canonical, write_csv
from postlens.sources.tables import read_table, create_small_table
from postlens.sources.text_folders import read_committed_lines, write_lines
from postlens.workspace import new_folder_path, map_concurrently, get_shuffle_partitions


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all dump records as a canonical CSV corpus."""
    output_dir = new_folder_path(spark, "canonical")
    write_csv(
        project_canonical(read_table(spark, data_dir, "flagged_posts", spread=True)),
        output_dir,
    )
    return read_canonical(spark, output_dir)


SINK_CSV_SQL = terms.csv_roundtrip(
    f"SELECT {terms.RECORD_CANONICAL_COLUMNS} FROM flagged_posts"
)


def sink_json_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all archive messages as JSON Lines partitioned by hour, and return summary columns."""
    output_dir = new_folder_path(spark, "hourly-json")
    messages = read_table(spark, data_dir, "archive_posts")
    lines = messages.select("day", "hour", to_json(struct(*POST_FIELDS)).alias("line"))
    # Range partitioning keeps a low-volume hour in one file and splits a skewed hour across tasks.
    num_partitions = get_shuffle_partitions(spark)
    write_hourly_json(
        lines.repartitionByRange(num_partitions, "day", "hour", xxhash64("line")),
        output_dir,
    )
    return parse_messages(
        read_hourly_json(spark, output_dir), ("id", "lang", "text")
    ).drop("line")


SINK_JSON_HOURLY_SQL = "SELECT day, hour, id, lang, text FROM archive_posts"


def sink_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled posts as a text corpus, one cleaned post per line."""
    output_dir = new_folder_path(spark, "lines")
    posts = drop_null_text(read_table(spark, data_dir, "labelled_posts"))
    write_lines(posts.select(clean_line("tweet_text").alias("line")), output_dir)
    return read_committed_lines(spark, output_dir).select("line")


SINK_TEXT_SQL = f"""
    SELECT {terms.clean_text("tweet_text")} AS line FROM labelled_posts WHERE tweet_text IS NOT NULL"""


def load_training_corpora(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each class as a canonical CSV corpus and read both back with the training loader."""
    output_dir = new_folder_path(spark, "corpora")
    posts = read_table(spark, data_dir, "labelled_posts", spread=True)

    def write_class_corpus(label: int) -> None:
        write_csv(
            project_canonical(posts.filter(col("label") == label)),
            f"{output_dir}/{label}",
        )

    map_concurrently(spark, write_class_corpus, LABELS)
    corpora = load_corpora(spark, f"{output_dir}/{FLAGGED}", f"{output_dir}/{VERIFIED}")
    return project_canonical(corpora, keep=["label"])


_CLASS_ROWS_SQL_PREFIX = (
    f"SELECT {terms.RECORD_CANONICAL_COLUMNS} FROM labelled_posts WHERE label ="
)
LOAD_TRAINING_CORPORA_SQL = f"""
    SELECT * FROM (
        SELECT *, 1 AS label FROM ({terms.csv_roundtrip(f"{_CLASS_ROWS_SQL_PREFIX} 1")})
        UNION ALL
        SELECT *, 0 FROM ({terms.csv_roundtrip(f"{_CLASS_ROWS_SQL_PREFIX} 0")}))
    WHERE tweet_text IS NOT NULL"""


def extract_flagged_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the flagged corpus from July 2019 to March 2020, and count total and late posts."""
    records = read_table(spark, data_dir, "flagged_posts")
    periods = months_between("2019-07", "2020-03")
    reports = backfill_flagged_corpus(
        records, new_folder_path(spark, "flagged-by-month"), periods
    )
    schema = "period string, n_posts bigint, n_late bigint"
    return create_small_table(spark, [asdict(report) for report in reports], schema)


EXTRACT_FLAGGED_BY_MONTH_SQL = """
    SELECT period, count(source_file) AS n_posts,
           count(*) FILTER (source_file <> 'posts_' || replace(period, '-', '_') || '.csv')
               AS n_late
    FROM (SELECT strftime(DATE '2019-07-01' + to_months(range::INT), '%Y-%m') AS period
          FROM range(9))
    LEFT JOIN (SELECT * FROM flagged_posts WHERE tweet_language = 'tr' AND is_retweet = 'false')
        ON contains(tweet_time, period)
    GROUP BY period"""
