"""I/O for the hourly feed archive, ``<root>/<day>/<hour>/*.json.bz2``, and its filtered copy.

Both are read as raw lines, so a job can parse only the fields it needs and still pass each line
through intact. bzip2 files are splittable, so a high-volume hour is read by multiple tasks.
"""

from collections import defaultdict
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, concat, substring, substring_index

from postlens.defaults import ALL_HOURS
from postlens.functions.strings import file_name
from postlens.schemas import Hour
from postlens.sources.filesystem import FileSystem
from postlens.sources.tables import BATCH_BYTES, stream_options
from postlens.sources.text_folders import read_partitioned_lines, write_lines

_LARGE_FILE_BYTES = 2**20
_TWO_DIGITS = "[0-9][0-9]"
_LOOKUP_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.json.bz2"}


def expand_hours(
    days: Iterable[str | int], hours: Iterable[str | int] = ALL_HOURS
) -> list[Hour]:
    """Return every combination of the given days and hours, sorted and deduplicated."""
    day_numbers = sorted(set(map(int, days)))
    hour_numbers = sorted(set(map(int, hours)))
    if not set(day_numbers) <= set(range(1, 32)) or not set(hour_numbers) <= set(
        range(24)
    ):
        raise ValueError("days run from 1 to 31 and hours from 0 to 23")
    return [
        Hour(f"{day:02d}", f"{hour:02d}")
        for day in day_numbers
        for hour in hour_numbers
    ]


def read_archive_lines(
    spark: SparkSession, root: str, hours: Collection[Hour] | None = None
) -> DataFrame:
    """Read ``day, hour, file_name, line`` for the given hours, or for all hours by default.

    Files for other hours are never opened, and hours without files are skipped.
    """
    folders, pattern = _resolve_input_paths(spark, root, hours)
    raw_df = spark.read.options(**_LOOKUP_OPTIONS).text(folders)
    # Spark computes the split size per scan, and many small files inflate it until the largest
    # files end up in one task. Scan large files separately to distribute them across all cores.
    is_large = col("_metadata.file_size") > _LARGE_FILE_BYTES
    return _select_matching_lines(raw_df.filter(is_large), pattern).union(
        _select_matching_lines(raw_df.filter(~is_large), pattern)
    )


def list_archive_files(
    spark: SparkSession, root: str, hours: Collection[Hour] | None = None
) -> DataFrame:
    """List ``day, hour, file_name, n_bytes, modified_at`` without opening any file."""
    folders, pattern = _resolve_input_paths(spark, root, hours)
    files = spark.read.options(**_LOOKUP_OPTIONS).load(folders, "binaryFile")
    path = col("path")
    return files.filter(path.rlike(pattern)).select(
        *_parse_path_columns(path),
        col("length").alias("n_bytes"),
        col("modificationTime").alias("modified_at"),
    )


def stream_archive_lines(
    spark: SparkSession, root: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream archive files as they arrive, with the same schema as `read_archive_lines`."""
    _, pattern = _resolve_input_paths(spark, root, hours=None)
    reader = spark.readStream.options(**_LOOKUP_OPTIONS, **stream_options(batch_bytes))
    return _select_matching_lines(reader.text(f"{root}/{_TWO_DIGITS}"), pattern)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line`` from a JSON Lines file, glob or directory tree, compressed or not."""
    raw_df = spark.read.option("recursiveFileLookup", True).text(path)
    return raw_df.select(col("value").alias("line"))


def write_hourly_json(
    lines: DataFrame, root: str, overwrite_hours: Collection[Hour] = ()
) -> None:
    """Write uncompressed JSON lines to ``day=<day>/hour=<hour>`` with dynamic partition overwrite.

    Existing partitions in ``overwrite_hours`` are replaced even if the input has no rows for them.
    """
    spark = lines.sparkSession
    lines = lines.select("day", "hour", "line")
    stale_hours = list_stored_hours(spark, root) & set(overwrite_hours)
    observation = Observation()
    df = lines
    if stale_hours:
        df = lines.observe(
            observation, collect_set(concat("day", "hour")).alias("hours")
        )
    writer = df.write.partitionBy("day", "hour").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").text(root)
    if stale_hours:
        written_hours = {
            Hour(day_hour[:2], day_hour[2:]) for day_hour in observation.get["hours"]
        }
        for day, hour in stale_hours - written_hours:
            write_lines(lines.limit(0), f"{root}/day={day}/hour={hour}", overwrite=True)


def list_stored_hours(spark: SparkSession, root: str) -> set[Hour]:
    """Return the hours that have a partition in a filtered archive."""
    folders = FileSystem(spark, root).glob(
        f"{root}/day={_TWO_DIGITS}/hour={_TWO_DIGITS}"
    )
    return {Hour(*(name[-2:] for name in folder.split("/")[-2:])) for folder in folders}


def read_hourly_json(spark: SparkSession, root: str) -> DataFrame:
    """Read ``day, hour, line`` from a filtered archive. Day and hour filters prune partitions."""
    return read_partitioned_lines(spark, root, "day string, hour string")


def _resolve_input_paths(
    spark: SparkSession, root: str, hours: Collection[Hour] | None
) -> tuple[list[str], str]:
    """Return the day folders to list and a regex matching file paths for the requested hours.

    Spark applies path-only predicates to its file listing before reading any data.
    """
    fs = FileSystem(spark, root)
    if not fs.exists(root):
        raise FileNotFoundError(f"no archive at {root}")
    folders, hour_regex = fs.glob(f"{root}/{_TWO_DIGITS}"), r"\d\d/\d\d"
    if hours is not None:
        by_day = defaultdict(list)
        for day, hour in sorted(hours):
            by_day[day].append(hour)
        folders = [folder for folder in folders if folder[-2:] in by_day]
        hour_regex = "|".join(
            f"{day}/(?:{'|'.join(day_hours)})" for day, day_hours in by_day.items()
        )
    depth = len([part for part in fs.qualified(root).split("/") if part])
    return folders, rf"\A(?:[^/]++/++){{{depth}}}(?:{hour_regex})/[^/]++\z"


def _select_matching_lines(df: DataFrame, pattern: str) -> DataFrame:
    path = col("_metadata.file_path")
    return df.filter(path.rlike(pattern)).select(
        *_parse_path_columns(path), col("value").alias("line")
    )


def _parse_path_columns(path: Column) -> list[Column]:
    relative_path = substring_index(path, "/", -3)
    return [
        substring(relative_path, 1, 2).alias("day"),
        substring(relative_path, 4, 2).alias("hour"),
        file_name(path).alias("file_name"),
    ]
