"""Jobs that build line-delimited corpora: text folders with one post or record per line."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from postlens.defaults import ALL_HOURS, LANGUAGE, RECORD_DAYS
from postlens.operators import curation
from postlens.operators.coverage import collect_per_hour
from postlens.operators.messages import parse_messages
from postlens.plans.reporting import log_report
from postlens.schemas import HOURS_PER_DAY, Hour
from postlens.sources import text_folders
from postlens.sources.archive import (
    expand_hours,
    list_archive_files,
    read_archive_lines,
)
from postlens.sources.csv_files import read_csv
from postlens.sources.filesystem import FileSystem, require_separate_paths

COMMIT_BYTES = 2**40


@dataclass(frozen=True)
class CorpusReport:
    """The number of lines written to a corpus."""

    n_lines: int


@dataclass(frozen=True)
class CoverageReport:
    """Counts of verified records, total lines and committed hours, including empty hours.

    ``n_days`` is ``n_hours`` converted to days and rounded down.
    """

    n_verified: int
    n_posts: int
    n_hours: int
    n_days: int


def flagged_text_corpus(
    spark: SparkSession, dump: str, target: str, language: str = LANGUAGE
) -> CorpusReport:
    """Write a dump's original posts in one language, one cleaned text per line, to a new folder."""
    lines = curation.build_flagged_lines(read_csv(spark, dump), language)
    return _write_corpus(lines, target, overwrite=False)


def consolidate_corpus(
    spark: SparkSession, folders: str, target: str, n_files: int | None = None
) -> CorpusReport:
    """Overwrite ``target`` with the lines of all committed folders matching the ``folders`` glob.

    Spark combines small files on read, so a shuffle is only needed when ``n_files`` is set.
    """
    require_separate_paths(spark, folders, target)
    target_uri = FileSystem(spark, target).qualified(target)
    sources = [
        folder
        for folder in text_folders.list_committed_folders(spark, folders)
        if folder != target_uri
    ]
    lines = text_folders.read_lines(spark, sources).select("line")
    return _write_corpus(
        lines.repartition(n_files) if n_files else lines, target, overwrite=True
    )


def dumps_to_corpus(
    spark: SparkSession, dumps: str, parts: str, target: str, language: str = LANGUAGE
) -> CorpusReport:
    """Overwrite the ``parts`` folder with the dumps' text, then consolidate it into ``target``."""
    for output_path in (parts, target):
        require_separate_paths(spark, dumps, output_path)
    lines = curation.build_flagged_lines(read_csv(spark, dumps), language)
    text_folders.write_lines(lines, parts, overwrite=True)
    return consolidate_corpus(spark, parts, target)


def archive_text_records(
    spark: SparkSession,
    archive: str,
    target: str,
    days: Iterable[str | int] = RECORD_DAYS,
    hours: Iterable[str | int] = ALL_HOURS,
    language: str = LANGUAGE,
) -> list[Hour]:
    """Write complete original posts as text records to a new ``target``, one folder per hour.

    Returns the hours written. Hours without files are skipped.
    """
    if FileSystem(spark, target).exists(target):
        raise FileExistsError(f"{target} exists; resume the job to add to it")
    return resume_text_records(spark, archive, target, days, hours, language)


def resume_text_records(
    spark: SparkSession,
    archive: str,
    target: str,
    days: Iterable[str | int] = RECORD_DAYS,
    hours: Iterable[str | int] = ALL_HOURS,
    language: str = LANGUAGE,
    commit_bytes: int = COMMIT_BYTES,
) -> list[Hour]:
    """Resume an interrupted `archive_text_records` run and return the hours written.

    Committed hours are skipped, even if empty, and their archive files are not read. Every other
    hour with input files or partial output is rebuilt entirely from the archive. Hours are committed
    in batches of about ``commit_bytes`` of input, so another failure loses at most one batch.
    """
    pending_hours = set(expand_hours(days, hours)) - text_folders.list_committed_hours(
        spark, target
    )
    partial_hours = pending_hours & text_folders.list_started_hours(spark, target)
    files = list_archive_files(spark, archive, pending_hours)
    bytes_by_hour = dict.fromkeys(partial_hours, 0) | collect_per_hour(
        files, F.sum("n_bytes")
    )
    for batch in _batch_hours_by_size(bytes_by_hour, commit_bytes):
        lines = read_archive_lines(spark, archive, batch)
        messages = parse_messages(lines, curation.TEXT_RECORD_FIELDS)
        text_folders.write_hour_folders(
            curation.build_text_records(messages, language), target, batch
        )
    return sorted(bytes_by_hour)


def verified_text_corpus(
    spark: SparkSession, records: str, target: str
) -> CoverageReport:
    """Overwrite ``target`` with the text of verified records from all committed hours."""
    require_separate_paths(spark, records, target)
    folders = text_folders.list_committed_folders(
        spark, f"{records}/{text_folders.HOUR_FOLDER_GLOB}"
    )
    metrics = Observation()
    parsed = curation.parse_text_records(
        text_folders.read_lines(spark, folders)
    ).observe(
        metrics, count_if("verified").alias("n_verified"), count("*").alias("n_posts")
    )
    lines = parsed.filter("verified").select(col("text").alias("line"))
    text_folders.write_lines(lines, target, overwrite=True)
    n_hours = len(folders)
    return log_report(
        CoverageReport(**metrics.get, n_hours=n_hours, n_days=n_hours // HOURS_PER_DAY)
    )


def archive_to_verified_corpus(
    spark: SparkSession,
    archive: str,
    records: str,
    target: str,
    days: Iterable[str | int] = RECORD_DAYS,
    language: str = LANGUAGE,
) -> CoverageReport:
    """Backfill the hourly ``records`` for ``days``, then write all verified texts to ``target``."""
    require_separate_paths(spark, archive, target)
    resume_text_records(spark, archive, records, days, language=language)
    return verified_text_corpus(spark, records, target)


def _batch_hours_by_size(
    bytes_by_hour: dict[Hour, int], target_bytes: int
) -> Iterator[list[Hour]]:
    batch, batch_bytes = [], 0
    for hour, n_bytes in sorted(bytes_by_hour.items()):
        batch.append(hour)
        batch_bytes += n_bytes
        if batch_bytes >= target_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _write_corpus(lines: DataFrame, target: str, overwrite: bool) -> CorpusReport:
    metrics = Observation()
    observed_lines = lines.observe(metrics, count("*").alias("n_lines"))
    text_folders.write_lines(observed_lines, target, overwrite)
    return log_report(CorpusReport(**metrics.get))
