"""Jobs that extract canonical CSV corpora from dumps and archived messages."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    when,
)

from postlens.defaults import LANGUAGE, PERIOD
from postlens.operators import curation
from postlens.operators.messages import parse_messages
from postlens.plans.reporting import log_report
from postlens.plans.shrinking import shrink_archive
from postlens.sources.archive import read_json_lines
from postlens.sources.csv_files import read_csv, write_csv
from postlens.sources.filesystem import require_separate_paths


@dataclass(frozen=True)
class ExtractionReport:
    """Input and output row counts for an extraction."""

    n_total: int
    n_kept: int


@dataclass(frozen=True)
class PeriodReport:
    """Output row counts for a period: all posts, and late arrivals from another period's dump."""

    period: str
    n_posts: int
    n_late: int


def extract_flagged_posts(
    spark: SparkSession,
    dumps: str,
    target: str,
    language: str = LANGUAGE,
    period: str = PERIOD,
) -> ExtractionReport:
    """Overwrite ``target`` with the dumps' original posts in the given language and period."""
    require_separate_paths(spark, dumps, target)
    return write_flagged_corpus(read_csv(spark, dumps), target, language, period)


def extract_verified_posts(
    spark: SparkSession, json_files: str, target: str, language: str = LANGUAGE
) -> ExtractionReport:
    """Overwrite ``target`` with verified authors' original posts from JSON Lines files.

    Uses an explicit schema, so files can be read even if a field is missing from every record.
    """
    require_separate_paths(spark, json_files, target)
    messages = parse_messages(read_json_lines(spark, json_files)).drop("line")
    return write_verified_corpus(messages, target, language)


def archive_to_verified_posts(
    spark: SparkSession,
    archive: str,
    shrunk: str,
    target: str,
    language: str = LANGUAGE,
) -> ExtractionReport:
    """Filter the raw archive into ``shrunk``, then extract the verified corpus from that copy."""
    require_separate_paths(spark, archive, target)
    shrink_archive(spark, archive, shrunk, language)
    return extract_verified_posts(spark, shrunk, target, language)


def write_flagged_corpus(
    records: DataFrame, target: str, language: str = LANGUAGE, period: str = PERIOD
) -> ExtractionReport:
    """Write the flagged corpus from a DataFrame of dump records. See `extract_flagged_posts`."""
    condition = curation.all_of(curation.flagged_filters(language, period))
    return _write_with_counts(records, condition, curation.project_canonical, target)


def write_verified_corpus(
    messages: DataFrame, target: str, language: str = LANGUAGE
) -> ExtractionReport:
    """Write the verified corpus from a DataFrame of messages. See `extract_verified_posts`."""

    def to_canonical(df: DataFrame) -> DataFrame:
        return curation.project_canonical(curation.flatten_messages(df))

    condition = curation.all_of(curation.verified_filters(messages, language))
    return _write_with_counts(messages, condition, to_canonical, target)


def months_between(first: str, last: str) -> list[str]:
    """Return all ``YYYY-MM`` periods from ``first`` to ``last``, inclusive."""
    start, end = (datetime.strptime(period, "%Y-%m") for period in (first, last))
    month_indices = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return [f"{index // 12:04d}-{index % 12 + 1:02d}" for index in month_indices]


def backfill_flagged_corpus(
    records: DataFrame,
    target: str,
    periods: Sequence[str],
    language: str = LANGUAGE,
    dump_name_template: str = "posts_{}_{}.csv",
) -> list[PeriodReport]:
    """Backfill multiple ``period=<period>`` partitions of the flagged corpus in a single scan.

    Posts are partitioned by event time, regardless of their source dump. A post counts as late if
    its ``source_file`` differs from ``dump_name_template`` formatted with its year and month. Only
    the partitions for the given periods are overwritten.
    """
    periods = list(dict.fromkeys(periods))
    if not periods:
        raise ValueError("name at least one period")
    matching_periods = array_compact(
        array(*[when(curation.matches_period(p), p) for p in periods])
    )
    records_with_period = records.withColumn("period", explode(matching_periods))
    posts = curation.build_flagged_corpus(
        records_with_period, language, col("period"), ["period", "source_file"]
    )

    count_exprs = []
    for index, period in enumerate(periods):
        in_period = col("period") == period
        is_late = col("source_file") != dump_name_template.format(*period.split("-"))
        count_exprs.append(count_if(in_period).alias(f"n_posts_{index}"))
        count_exprs.append(count_if(in_period & is_late).alias(f"n_late_{index}"))
    observation = Observation()
    write_csv(
        posts.observe(observation, *count_exprs).drop("source_file"), target, ["period"]
    )

    counts = observation.get
    reports = [
        log_report(
            PeriodReport(period, counts[f"n_posts_{index}"], counts[f"n_late_{index}"])
        )
        for index, period in enumerate(periods)
    ]
    for report in reports:
        if report.n_posts == 0:
            empty_df = posts.drop("period", "source_file").limit(0)
            write_csv(empty_df, f"{target}/period={report.period}")
    return reports


def _write_with_counts(
    df: DataFrame,
    condition: Column,
    to_canonical: Callable[[DataFrame], DataFrame],
    target: str,
) -> ExtractionReport:
    """Filter, convert and write rows, counting them with an Observation to avoid a second scan."""
    observation = Observation()
    observed_df = df.observe(
        observation, count("*").alias("n_total"), count_if(condition).alias("n_kept")
    )
    write_csv(to_canonical(observed_df.filter(condition)), target)
    return log_report(ExtractionReport(**observation.get))
