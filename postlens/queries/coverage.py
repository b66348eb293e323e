"""Coverage reports for the archive and the text output of earlier runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from postlens.operators import coverage
from postlens.operators.curation import parse_text_records
from postlens.queries import sql_terms as terms
from postlens.sources.tables import read_table
from postlens.sources.text_folders import with_folder_hour


def audit_output_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text output folder with its commit status and read and skipped line counts."""
    return coverage.audit_folders(*_read_inventory(spark, data_dir))


AUDIT_OUTPUT_FOLDERS_SQL = """
    WITH folders AS (
        SELECT folder, folder IN (
            SELECT folder FROM output_markers WHERE file_name = '_SUCCESS') AS committed
        FROM (SELECT folder FROM output_lines UNION SELECT folder FROM output_markers))
    SELECT folder, committed,
           count(DISTINCT file_name) FILTER (starts_with(file_name, 'part-')) AS n_files,
           count(line) FILTER (committed AND starts_with(file_name, 'part-')) AS n_read,
           count(line) - n_read AS n_skipped
    FROM folders LEFT JOIN output_lines USING (folder) GROUP BY folder, committed"""


def parse_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse committed hourly text records into typed columns, with nulls for malformed lines."""
    lines = coverage.filter_committed_lines(*_read_hourly_inventory(spark, data_dir))
    return parse_text_records(with_folder_hour(lines))


PARSE_RECORD_SQL = f"""
    SELECT folder[9:10] AS day, folder[12:13] AS hour, parts.text AS text,
           TRY_CAST(parts.followers AS BIGINT) AS followers,
           TRY_CAST(parts.following AS BIGINT) AS following, parts.verified = 'true' AS verified
    FROM (
        SELECT folder, CASE WHEN regexp_matches(line, '{terms.TEXT_RECORD_PATTERN}') THEN regexp_extract(
            line, '{terms.TEXT_RECORD_PATTERN}', ['text', 'followers', 'following', 'verified']) END AS parts
        FROM {terms.COMMITTED_LINES} WHERE starts_with(folder, 'archive/'))"""


def archive_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the verified records, lines, hours and whole days in the committed hourly output."""
    return coverage.summarize_coverage(*_read_hourly_inventory(spark, data_dir))


ARCHIVE_COVERAGE_SQL = f"""
    SELECT *, n_hours // 24 AS n_days FROM (
        SELECT count(*) FILTER (verified) AS n_verified, count(*) AS n_posts,
               (SELECT count(DISTINCT folder) FROM output_markers
                WHERE file_name = '_SUCCESS' AND starts_with(folder, 'archive/')) AS n_hours
        FROM ({PARSE_RECORD_SQL}))"""


def archive_hour_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of hours missing from the archive, which the hourly jobs skip silently."""
    return coverage.find_hour_gaps(read_table(spark, data_dir, "archive_posts"))


ARCHIVE_HOUR_GAPS_SQL = """
    SELECT arg_min(day, n) AS first_day, arg_min(hour, n) AS first_hour,
           arg_max(day, n) AS last_day, arg_max(hour, n) AS last_hour, count(*) AS n_hours
    FROM (
        SELECT *, n - row_number() OVER (ORDER BY n) AS stretch
        FROM (SELECT range AS n, printf('%02d', n // 24 + 1) AS day, printf('%02d', n % 24) AS hour
              FROM range(744))
        ANTI JOIN archive_posts USING (day, hour))
    GROUP BY stretch"""


def _read_inventory(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name) for name in ("output_lines", "output_markers")
    ]


def _read_hourly_inventory(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    is_hourly_folder = col("folder").startswith("archive/")
    return [df.filter(is_hourly_folder) for df in _read_inventory(spark, data_dir)]
