"""Jobs that filter the hourly archive to original posts in one language.

Matching lines are copied verbatim. This preserves every field, including unknown ones, and avoids
an extra scan of the archive for schema inference.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, lit, xxhash64

from postlens.defaults import LANGUAGE
from postlens.operators.coverage import is_in_hours, collect_per_hour
from postlens.operators.curation import filter_original_messages
from postlens.operators.messages import parse_messages
from postlens.schemas import Hour
from postlens.sources.archive import (
    list_archive_files,
    read_archive_lines,
    read_hourly_json,
    list_stored_hours,
    write_hourly_json,
)
from postlens.sources.filesystem import require_separate_paths
from postlens.sources.tables import create_small_table
from postlens.sources.text_folders import list_committed_folders

_MANIFEST_SCHEMA = "day string, hour string, fingerprint bigint, n_posts bigint"
_REPORT_SCHEMA = (
    "day string, hour string, n_before bigint, n_after bigint, redone boolean"
)


class _ManifestEntry(NamedTuple):
    """The source file fingerprint and output post count for an hourly partition."""

    fingerprint: int
    n_posts: int


def shrink_lines(lines: DataFrame, language: str = LANGUAGE) -> DataFrame:
    """Return the ``day, hour, line`` rows that contain an original post in ``language``."""
    messages = parse_messages(lines, ("lang", "retweeted_status"))
    return filter_original_messages(messages, language).select("day", "hour", "line")


def shrink_archive(
    spark: SparkSession, archive: str, target: str, language: str = LANGUAGE
) -> None:
    """Copy original posts in ``language`` to ``target``, partitioned by hour.

    On a rerun, only the hours that have files in the archive are overwritten.
    """
    require_separate_paths(spark, archive, target)
    is_rerun = bool(list_stored_hours(spark, target))
    hours_to_overwrite = (
        collect_per_hour(list_archive_files(spark, archive), count("*"))
        if is_rerun
        else ()
    )
    write_hourly_json(
        shrink_lines(read_archive_lines(spark, archive), language),
        target,
        hours_to_overwrite,
    )


def read_shrunk_posts(spark: SparkSession, root: str) -> DataFrame:
    """Read a filtered archive as ``day, hour, id, text`` and ``record``, the raw JSON object."""
    posts = parse_messages(read_hourly_json(spark, root), ("id", "text"))
    return posts.select("day", "hour", "id", "text", col("line").alias("record"))


def refresh_shrunk_archive(
    spark: SparkSession,
    archive: str,
    target: str,
    manifest: str,
    language: str = LANGUAGE,
) -> DataFrame:
    """Incrementally reprocess the hours whose source files or output changed since the last run.

    Returns one row per archive hour, with the output post counts ``n_before`` and ``n_after`` and
    a ``redone`` flag for reprocessed hours.

    ``manifest`` is a small table of each hour's state when it was last processed; if it is missing,
    all hours are processed. Fingerprints are computed before the data is read and the manifest is
    replaced only after the write, so after a crash, or if a file arrives mid-run, the next refresh
    reprocesses the hour.
    """
    require_separate_paths(spark, archive, target)
    for data_path in (archive, target):
        require_separate_paths(spark, data_path, manifest)
    saved_state = _read_manifest(spark, manifest)
    fingerprint_expr = bit_xor(
        xxhash64("file_name", "n_bytes", "modified_at", lit(language))
    )
    fingerprints = collect_per_hour(
        list_archive_files(spark, archive), fingerprint_expr
    )
    has_output = bool(list_stored_hours(spark, target))
    existing_counts = (
        collect_per_hour(read_hourly_json(spark, target), count("*"))
        if has_output
        else {}
    )
    state_before = {
        hour: _ManifestEntry(fingerprints[hour], existing_counts.get(hour, 0))
        for hour in fingerprints
    }
    stale_hours = {
        hour for hour in fingerprints if state_before[hour] != saved_state.get(hour)
    }

    state_after = dict(state_before)
    if stale_hours:
        lines = read_archive_lines(spark, archive, stale_hours)
        write_hourly_json(shrink_lines(lines, language), target, stale_hours)
        new_counts = collect_per_hour(
            read_hourly_json(spark, target).filter(is_in_hours(stale_hours)), count("*")
        )
        state_after |= {
            hour: _ManifestEntry(fingerprints[hour], new_counts.get(hour, 0))
            for hour in stale_hours
        }
        entries = [
            hour._asdict() | entry._asdict() for hour, entry in state_after.items()
        ]
        create_small_table(spark, entries, _MANIFEST_SCHEMA).write.parquet(
            manifest, "overwrite"
        )

    report = [
        hour._asdict()
        | {
            "n_before": state_before[hour].n_posts,
            "n_after": entry.n_posts,
            "redone": hour in stale_hours,
        }
        for hour, entry in sorted(state_after.items())
    ]
    return create_small_table(spark, report, _REPORT_SCHEMA)


def _read_manifest(spark: SparkSession, manifest: str) -> dict[Hour, _ManifestEntry]:
    entries = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        *list_committed_folders(spark, manifest)
    )
    return {
        Hour(day, hour): _ManifestEntry(*entry)
        for day, hour, *entry in entries.collect()
    }
