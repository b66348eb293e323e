"""Coverage checks and gap detection for the archive and the text output.

Text output can also be audited as an *inventory*: a table of lines (``folder, file_name, line``)
and a table of metadata entries (``folder, file_name``).
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    floor,
    format_string,
    get,
    inline,
    isnull,
    lit,
    posexplode,
    sort_array,
    when,
)

from postlens.defaults import LANGUAGE
from postlens.functions.planning import nested_literal
from postlens.functions.strings import strip_carriage_returns
from postlens.operators.curation import matches_language, parse_text_records
from postlens.operators.messages import with_message
from postlens.schemas import COMMIT_MARKER, DATA_FILE_PREFIX, HOURS_PER_DAY, Hour


def is_in_hours(hours: Collection[Hour]) -> Column:
    """Check whether a row's ``day`` and ``hour`` are in ``hours``."""
    hour_keys = nested_literal([day + hour for day, hour in hours], "array<string>")
    return array_contains(hour_keys, concat("day", "hour"))


def collect_per_hour(df: DataFrame, agg_expr: Column) -> dict[Hour, int]:
    """Collect one aggregate per hour. The result is small, as an archive spans at most a month."""
    totals = df.groupBy("day", "hour").agg(agg_expr)
    return {Hour(day, hour): total for day, hour, total in totals.collect()}


def count_hourly_contents(
    lines: DataFrame, hours: Collection[Hour], language: str = LANGUAGE
) -> DataFrame:
    """Count files, JSON objects and objects in ``language`` for each of ``hours``, zero-filled."""
    file_counts = (
        with_message(lines, ("lang",))
        .groupBy("day", "hour", "file_name")
        .agg(
            count("message").alias("n_objects"),
            count_if(matches_language("message.lang", language)).alias("n_language"),
        )
    )
    hour_array = nested_literal(
        [hour._asdict() for hour in hours], "array<struct<day: string, hour: string>>"
    )
    requested_hours = lines.sparkSession.range(1, numPartitions=1).select(
        inline(hour_array), lit(True).alias("wanted")
    )
    return (
        file_counts.unionByName(requested_hours, allowMissingColumns=True)
        .groupBy("day", "hour")
        .agg(
            bool_or("wanted").alias("wanted"),
            count("file_name").alias("n_files"),
            _sum_or_zero("n_objects").alias("n_objects"),
            _sum_or_zero("n_language").alias("n_language"),
        )
        .filter("wanted")
        .drop("wanted")
    )


def find_hour_gaps(messages: DataFrame, n_days: int = 31) -> DataFrame:
    """Return the first hour, last hour and length of each gap in a month's hourly data."""
    n_hours = n_days * HOURS_PER_DAY
    hour_index = (col("day").cast("int") - 1) * HOURS_PER_DAY + col("hour").cast("int")
    # The set is bounded by the hours in a month. Sentinel values expose gaps at either end.
    seen_hours = collect_set(when(hour_index.between(0, n_hours - 1), hour_index))
    bounds = messages.agg(
        sort_array(concat(seen_hours, lit([-1, n_hours]))).alias("seen")
    )
    exploded = bounds.select("seen", posexplode("seen").alias("index", "before"))
    first = col("before") + 1
    last = get("seen", col("index") + 1) - 1

    def format_day_hour(prefix: str, hour: Column) -> list[Column]:
        return [
            format_string("%02d", floor(hour / HOURS_PER_DAY) + 1).alias(
                f"{prefix}_day"
            ),
            format_string("%02d", hour % HOURS_PER_DAY).alias(f"{prefix}_hour"),
        ]

    length = (last - first + 1).cast("bigint").alias("n_hours")
    return exploded.filter(first <= last).select(
        *format_day_hour("first", first), *format_day_hour("last", last), length
    )


def filter_committed_lines(lines: DataFrame, entries: DataFrame) -> DataFrame:
    """Return ``folder, line`` from data files in committed folders, with trailing CRs stripped."""
    committed = lines.filter(_is_data_file()).join(
        entries.filter(_is_marker()), "folder", "left_semi"
    )
    return committed.select("folder", strip_carriage_returns("line").alias("line"))


def audit_folders(lines: DataFrame, entries: DataFrame) -> DataFrame:
    """Report commit status, data file count, and lines read and skipped per inventory folder."""
    line_counts = lines.groupBy("folder", "file_name").agg(count("*").alias("n_lines"))
    marker_flags = entries.select("folder", _is_marker().alias("is_marker"))
    folder_stats = (
        line_counts.unionByName(marker_flags, allowMissingColumns=True)
        .groupBy("folder")
        .agg(
            (count_if("is_marker") > 0).alias("committed"),
            count_if(_is_data_file()).alias("n_files"),
            _sum_or_zero(when(_is_data_file(), col("n_lines"))).alias("n_data"),
            _sum_or_zero("n_lines").alias("n_lines"),
        )
    )
    n_read = when(col("committed"), col("n_data")).otherwise(0)
    n_skipped = (col("n_lines") - n_read).alias("n_skipped")
    return folder_stats.select(
        "folder", "committed", "n_files", n_read.alias("n_read"), n_skipped
    )


def summarize_coverage(lines: DataFrame, entries: DataFrame) -> DataFrame:
    """Summarise committed hour folders in one row: verified records, lines, hours and full days."""
    records = parse_text_records(filter_committed_lines(lines, entries)).select(
        "verified"
    )
    committed_hours = entries.filter(_is_marker()).select("folder").distinct()
    n_hours = count("folder")
    return records.unionByName(committed_hours, allowMissingColumns=True).agg(
        count_if("verified").alias("n_verified"),
        count_if(isnull("folder")).alias("n_posts"),
        n_hours.alias("n_hours"),
        floor(n_hours / HOURS_PER_DAY).alias("n_days"),
    )


def _is_data_file() -> Column:
    return col("file_name").startswith(DATA_FILE_PREFIX)


def _is_marker() -> Column:
    return col("file_name") == COMMIT_MARKER


def _sum_or_zero(column: Column | str) -> Column:
    return coalesce(F.sum(column), lit(0))
