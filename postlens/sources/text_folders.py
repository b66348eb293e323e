"""I/O for folders of text files. A folder is complete only once it contains the commit marker."""

from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, substring, substring_index

from postlens.functions.strings import strip_carriage_returns
from postlens.schemas import COMMIT_MARKER, DATA_FILE_PREFIX, Hour
from postlens.sources.filesystem import FileSystem
from postlens.sources.tables import create_small_table
from postlens.workspace import map_concurrently

HOUR_FOLDER_GLOB = "[0-9][0-9]_[0-9][0-9]"
_COMMIT_THREADS = 8


def write_lines(lines: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write the ``line`` column as UTF-8 with LF endings, and commit the folder when complete."""
    lines.select("line").write.mode("overwrite" if overwrite else "errorifexists").text(
        path
    )


def list_committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Return the committed folders that match a path or glob."""
    markers = FileSystem(spark, pattern).glob(f"{pattern}/{COMMIT_MARKER}")
    return [marker.rpartition("/")[0] for marker in markers]


def read_lines(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Read ``folder, line`` from the data files in the given folders, stripping trailing CRs.

    U+FEFF at the start of a file is treated as a byte order mark and dropped.
    """
    raw_df = spark.read.text(
        folders, lineSep="\n", pathGlobFilter=f"{DATA_FILE_PREFIX}*"
    )
    folder = substring_index(substring_index("_metadata.file_path", "/", -2), "/", 1)
    return raw_df.select(
        folder.alias("folder"), strip_carriage_returns("value").alias("line")
    )


def read_committed_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read ``folder, line`` from committed folders, ignoring partial output from failed runs."""
    return read_lines(spark, list_committed_folders(spark, pattern))


def read_partitioned_lines(
    spark: SparkSession, root: str, partition_schema: str
) -> DataFrame:
    """Read the partition columns and ``line`` from Hive-style (``name=value``) text partitions.

    An explicit ``partition_schema`` prevents a value like ``02`` from being inferred as a number.
    """
    schema = f"{partition_schema}, line string"
    source = FileSystem(spark, root)
    if not source.exists(root):
        raise FileNotFoundError(f"no folder at {root}")
    if not source.glob(f"{root}/*=*"):
        return create_small_table(spark, [], schema)
    source = spark.read.schema(schema).text(root)
    return source.select(*[name for name in source.columns if name != "line"], "line")


def with_folder_hour(lines: DataFrame) -> DataFrame:
    """Replace ``folder`` with ``day`` and ``hour``, parsed from its ``<day>_<hour>`` suffix."""
    day = substring("folder", -5, 2)
    hour = substring("folder", -2, 2)
    return lines.select(day.alias("day"), hour.alias("hour"), "*").drop("folder")


def read_hour_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read ``day, hour, line`` from the committed hourly folders under ``root``."""
    return with_folder_hour(read_committed_lines(spark, f"{root}/{HOUR_FOLDER_GLOB}"))


def list_started_hours(spark: SparkSession, root: str) -> set[Hour]:
    """Return the hours that have a folder under ``root``, committed or not."""
    return _parse_folder_hours(
        FileSystem(spark, root).glob(f"{root}/{HOUR_FOLDER_GLOB}")
    )


def list_committed_hours(spark: SparkSession, root: str) -> set[Hour]:
    """Return the committed hours under ``root``, including empty ones."""
    return _parse_folder_hours(
        list_committed_folders(spark, f"{root}/{HOUR_FOLDER_GLOB}")
    )


def write_hour_folders(lines: DataFrame, root: str, hours: Collection[Hour]) -> None:
    """Write ``day, hour, line`` rows to a committed ``<day>_<hour>`` folder for each of ``hours``.

    A single job writes all hours to a staging folder without a shuffle. Each hour is moved into
    place before its commit marker is written, so readers never see partial output. Hours without
    rows are committed empty, and existing folders are overwritten. Other hours are left unchanged.
    """
    spark = lines.sparkSession
    fs = FileSystem(spark, root)
    existing = list_started_hours(spark, root)
    with fs.staging_folder(root) as staging_path:
        output_df = lines.select(concat_ws("_", "day", "hour").alias("folder"), "line")
        output_df.write.partitionBy("folder").text(staging_path)

        def commit_new_hour(name: str) -> None:
            for staged_folder in fs.glob(f"{staging_path}/folder={name}"):
                fs.rename(staged_folder, f"{root}/{name}")
            fs.write(f"{root}/{name}/{COMMIT_MARKER}")

        def overwrite_hour(name: str) -> None:
            staged_df = read_lines(spark, fs.glob(f"{staging_path}/folder={name}"))
            write_lines(staged_df, f"{root}/{name}", overwrite=True)

        with ThreadPoolExecutor(_COMMIT_THREADS) as pool:
            list(pool.map(commit_new_hour, map("_".join, set(hours) - existing)))
        map_concurrently(
            spark, overwrite_hour, map("_".join, set(hours) & existing), _COMMIT_THREADS
        )


def _parse_folder_hours(folders: list[str]) -> set[Hour]:
    return {Hour(folder[-5:-3], folder[-2:]) for folder in folders}
