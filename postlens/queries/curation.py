"""Queries that filter, flatten, label and validate posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from postlens.operators import curation
from postlens.operators.messages import discover_fields
from postlens.plans import inspection
from postlens.queries import sql_terms as terms
from postlens.schemas import CANONICAL_COLUMNS
from postlens.sources.tables import read_table
from postlens.workspace import new_folder_path

_MESSAGE_SUMMARY_COLUMNS = ("day", "hour", "id", "created_at", "lang", "text")
_MESSAGE_SUMMARY_SQL = (
    f"SELECT {', '.join(_MESSAGE_SUMMARY_COLUMNS)} FROM archive_posts"
)


def filter_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dump records whose language code is exactly ``tr`` (Turkish)."""
    records = read_table(spark, data_dir, "flagged_posts")
    return records.filter(curation.matches_language("tweet_language"))


FILTER_LANGUAGE_SQL = "SELECT * FROM flagged_posts WHERE tweet_language = 'tr'"


def filter_original_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dump records whose repost flag is false."""
    return read_table(spark, data_dir, "flagged_posts").filter(
        curation.is_original_record()
    )


FILTER_ORIGINAL_FLAG_SQL = "SELECT * FROM flagged_posts WHERE is_retweet = 'false'"


def filter_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dump records from January 2020."""
    return read_table(spark, data_dir, "flagged_posts").filter(
        curation.matches_period()
    )


FILTER_PERIOD_SQL = "SELECT * FROM flagged_posts WHERE contains(tweet_time, '2020-01')"


def filter_original_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary columns for archive messages with no nested ``retweeted_status``."""
    messages = read_table(spark, data_dir, "archive_posts")
    return messages.filter(curation.is_original_message(messages)).select(
        *_MESSAGE_SUMMARY_COLUMNS
    )


FILTER_ORIGINAL_NESTED_SQL = f"{_MESSAGE_SUMMARY_SQL} WHERE retweeted_status IS NULL"


def filter_verified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary columns for archive posts by verified authors."""
    messages = read_table(spark, data_dir, "archive_posts")
    return messages.filter(curation.has_verified_author()).select(
        *_MESSAGE_SUMMARY_COLUMNS
    )


FILTER_VERIFIED_SQL = f'{_MESSAGE_SUMMARY_SQL} WHERE "user".verified'


def filter_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary columns for archive posts with all fields required for a text record."""
    messages = read_table(spark, data_dir, "archive_posts")
    return messages.filter(curation.is_complete()).select(*_MESSAGE_SUMMARY_COLUMNS)


FILTER_COMPLETE_SQL = f"{_MESSAGE_SUMMARY_SQL} WHERE {terms.HAS_REQUIRED_FIELDS}"


def flatten_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archive message's id and flattened author profile."""
    flattened = curation.flatten_author(read_table(spark, data_dir, "archive_posts"))
    return flattened.select("id", *CANONICAL_COLUMNS[:4], "verified")


FLATTEN_AUTHOR_SQL = f"""
    SELECT * EXCLUDE (tweet_text, tweet_time)
    FROM (SELECT id, {terms.MESSAGE_CANONICAL_COLUMNS}, "user".verified AS verified
          FROM archive_posts)"""


def resolve_full_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archive message's id and untruncated text."""
    messages = read_table(spark, data_dir, "archive_posts")
    return messages.select("id", curation.full_text().alias("tweet_text"))


RESOLVE_FULL_TEXT_SQL = f"SELECT id, {terms.FULL_TEXT} AS tweet_text FROM archive_posts"


def project_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all dump records to the canonical schema, casting counts to integers."""
    return curation.project_canonical(read_table(spark, data_dir, "flagged_posts"))


PROJECT_CANONICAL_SQL = f"SELECT {terms.RECORD_CANONICAL_COLUMNS} FROM flagged_posts"


def flatten_archive_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten archive posts to the canonical schema, plus the columns downstream filters need."""
    posts = read_table(spark, data_dir, "archive_posts").filter(isnotnull("id"))
    flattened = curation.flatten_messages(posts)
    return flattened.select("id", *CANONICAL_COLUMNS, "lang", "verified", "is_repost")


FLATTEN_ARCHIVE_POSTS_SQL = f"""
    SELECT id, {terms.MESSAGE_CANONICAL_COLUMNS}, lang, "user".verified AS verified,
           retweeted_status IS NOT NULL AS is_repost
    FROM archive_posts WHERE id IS NOT NULL"""


def label_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the curated flagged posts (label 1) and verified posts (label 0)."""
    return curation.union_with_labels(
        curation.build_flagged_corpus(read_table(spark, data_dir, "flagged_posts")),
        curation.build_verified_corpus(read_table(spark, data_dir, "archive_posts")),
    )


LABEL_UNION_SQL = f"""
    SELECT {terms.RECORD_CANONICAL_COLUMNS}, 1 AS label FROM flagged_posts WHERE {terms.IS_FLAGGED}
    UNION ALL
    SELECT {terms.MESSAGE_CANONICAL_COLUMNS}, 0 FROM archive_posts WHERE {terms.IS_VERIFIED}"""


def validate_flagged_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid dump records, quarantine invalid ones and return their rejection reasons."""
    output_dir = new_folder_path(spark, "validated")
    records = read_table(spark, data_dir, "flagged_posts")
    invalid_records = inspection.quarantine_records(
        records, f"{output_dir}/valid", f"{output_dir}/quarantine"
    )
    return invalid_records.select("source_file", "tweetid", "reasons")


VALIDATE_FLAGGED_POSTS_SQL = rf"""
    SELECT source_file, tweetid, concat_ws(',',
        CASE WHEN coalesce({terms.trim_text("tweet_text")}, '') = '' THEN 'no_text' END,
        CASE WHEN tweet_language IS NULL THEN 'no_language' END,
        CASE WHEN coalesce(is_retweet, '') NOT IN ('true', 'false') THEN 'bad_flag' END,
        CASE WHEN NOT regexp_matches(coalesce(tweet_time, ''), '\d{{4}}-\d\d') THEN 'bad_time' END,
        CASE WHEN follower_count IS NOT NULL AND {terms.parse_bigint("follower_count")} IS NULL
               OR following_count IS NOT NULL AND {terms.parse_bigint("following_count")} IS NULL
             THEN 'bad_count' END) AS reasons
    FROM flagged_posts WHERE reasons <> ''"""


def validate_archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed archive lines and count lines by hour and category."""
    lines = read_table(spark, data_dir, "archive_lines", spread=True)
    return inspection.quarantine_archive_lines(
        lines, new_folder_path(spark, "broken-lines")
    )


VALIDATE_ARCHIVE_LINES_SQL = f"""
    WITH hours AS (
        SELECT day, hour, count(*) AS n, count(*) FILTER ({terms.trim_text("line")} = '') AS n_blank
        FROM archive_lines GROUP BY ALL),
    objects AS (
        SELECT day, hour, CASE WHEN coalesce("delete", "limit") IS NOT NULL THEN 'notice'
                               WHEN {terms.HAS_REQUIRED_FIELDS} THEN 'complete'
                               ELSE 'incomplete' END AS kind
        FROM {terms.MESSAGES})
    SELECT day, hour, n_blank, n - n_blank - count(kind) AS n_broken,
           count(*) FILTER (kind = 'notice') AS n_notice,
           count(*) FILTER (kind = 'incomplete') AS n_incomplete,
           count(*) FILTER (kind = 'complete') AS n_complete
    FROM hours LEFT JOIN objects USING (day, hour) GROUP BY day, hour, n, n_blank"""


def infer_archive_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each archive field with its JSON type and the number of lines and hours it occurs in."""
    return discover_fields(read_table(spark, data_dir, "archive_lines", spread=True))


INFER_ARCHIVE_SCHEMA_SQL = f"""
    WITH RECURSIVE members(day, hour, path, value) AS (
        SELECT day, hour, NULL::VARCHAR, line::JSON FROM {terms.MESSAGES}
        UNION ALL
        SELECT day, hour, concat_ws('.', path, name), value -> ('/' || name)
        FROM (SELECT *, unnest(json_keys(value)) AS name FROM members))
    SELECT path,
           CASE json_type(value) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
                WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                ELSE 'number' END AS kind,
           count(*) AS n_lines, count(DISTINCT (day, hour)) AS n_hours
    FROM members WHERE path IS NOT NULL AND json_type(value) <> 'NULL' GROUP BY ALL"""
