"""CLI wrappers that read input files and pass them to the jobs that take DataFrames."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postlens.defaults import LANGUAGE, PERIOD
from postlens.ml import store
from postlens.ml.detector import Detector
from postlens.ml.encoders import TransformerEncoder
from postlens.operators.messages import discover_fields, parse_messages
from postlens.plans import extraction, inspection, scoring, training
from postlens.sources.archive import read_archive_lines, stream_archive_lines
from postlens.sources.csv_files import read_csv, read_dumps, stream_dumps
from postlens.sources.filesystem import require_separate_paths
from postlens.sources.tables import BATCH_BYTES
from postlens.streaming import corpora, counts
from postlens.workspace import get_shuffle_partitions


def backfill_flagged_posts(
    spark: SparkSession,
    dumps: str,
    target: str,
    first: str,
    last: str,
    language: str = LANGUAGE,
) -> list[extraction.PeriodReport]:
    """Backfill the flagged corpus for each month from ``first`` to ``last`` (e.g. 2020-01)."""
    records = read_csv(spark, dumps, "source_file")
    periods = extraction.months_between(first, last)
    return extraction.backfill_flagged_corpus(records, target, periods, language)


def validate_dumps(
    spark: SparkSession, dumps: str, valid: str, quarantine: str
) -> DataFrame:
    """Write valid dump records, quarantine invalid ones, and count the failures by reason."""
    for target in (valid, quarantine):
        require_separate_paths(spark, dumps, target)
    records = read_csv(spark, dumps, "source_file")
    return (
        inspection.quarantine_records(records, valid, quarantine)
        .groupBy("reasons")
        .count()
    )


def validate_archive(spark: SparkSession, archive: str, quarantine: str) -> DataFrame:
    """Quarantine malformed archive lines and return hourly line counts by kind."""
    require_separate_paths(spark, archive, quarantine)
    counts_df = inspection.quarantine_archive_lines(
        read_archive_lines(spark, archive), quarantine
    )
    return counts_df.orderBy("day", "hour")


def infer_archive_schema(spark: SparkSession, archive: str) -> DataFrame:
    """List every field in the archive, with the lines and hours that it appears in."""
    return discover_fields(read_archive_lines(spark, archive)).orderBy("path", "kind")


def raw_to_detector(
    spark: SparkSession,
    dumps: str,
    archive: str,
    target: str,
    language: str = LANGUAGE,
    period: str = PERIOD,
    limit: int = 0,
    uncased: bool = False,
    transformer: str | None = None,
) -> training.Training:
    """Curate the dumps and the archive, and train a detector on them."""
    for source in (dumps, archive):
        require_separate_paths(spark, source, target)
    records = read_csv(spark, dumps)
    messages = _parse_message_lines(read_archive_lines(spark, archive))
    options = {"limit": limit, "uncased": uncased, "transformer": transformer}
    return training.raw_to_detector(
        records, messages, target, language, period, **options
    )


def import_model(
    spark: SparkSession,
    mllib_model: str,
    transformer: str,
    model_path: str,
    uncased: bool = False,
) -> None:
    """Import a tuned MLlib model trained on transformer embeddings and save it as a detector."""
    require_separate_paths(spark, mllib_model, model_path)
    classifier = store.load_mllib_classifier(mllib_model)
    detector = Detector(TransformerEncoder(transformer, uncased), classifier)
    store.save_detector(spark, detector, model_path)


def score_posts(
    spark: SparkSession,
    model_path: str,
    posts: str,
    target: str,
    file_format: str = "csv",
    text_column: str = "tweet_text",
    encoders: tuple[str, ...] = (),
) -> None:
    """Score posts from csv, text, parquet or json files and overwrite the target Parquet table.

    Applies every model at ``model_path``, or only those saved with one of ``encoders`` if given.
    """
    for source in (model_path, posts):
        require_separate_paths(spark, source, target)
    if file_format == "csv":
        posts_df = read_csv(spark, posts)
        # Each CSV file is parsed by a single task, so repartition to encode in parallel.
        if len(posts_df.inputFiles()) < spark.sparkContext.defaultParallelism:
            posts_df = posts_df.repartition(get_shuffle_partitions(spark))
    elif file_format == "text":
        posts_df = spark.read.text(posts).toDF(text_column)
    else:
        posts_df = spark.read.load(posts, file_format)
    scored_df = store.score_with_saved_models(
        posts_df, model_path, encoders or None, text_column
    )
    scored_df.write.parquet(target, "overwrite")


def score_archive(
    spark: SparkSession,
    model_path: str,
    archive: str,
    target: str,
    language: str = LANGUAGE,
) -> DataFrame:
    """Write scores for all original archive posts and return an hourly summary."""
    for source in (model_path, archive):
        require_separate_paths(spark, source, target)
    messages = _parse_message_lines(read_archive_lines(spark, archive))
    summary_df = scoring.score_archive(messages, model_path, target, language)
    return summary_df.orderBy("model_id", "day", "hour")


def follow_archive(
    spark: SparkSession,
    archive: str,
    target: str,
    checkpoint: str,
    language: str = LANGUAGE,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Start a streaming query that shrinks archive files as they arrive."""
    lines = stream_archive_lines(spark, archive, batch_bytes)
    return corpora.stream_shrink_archive(lines, target, checkpoint, language, every)


def follow_dumps(
    spark: SparkSession,
    dumps: str,
    target: str,
    checkpoint: str,
    language: str = LANGUAGE,
    period: str = PERIOD,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Stream posts from new dumps into the flagged corpus."""
    files = stream_dumps(spark, dumps, batch_bytes)
    return corpora.stream_flagged_posts(
        files, target, checkpoint, language, period, every
    )


def follow_verified_posts(
    spark: SparkSession,
    archive: str,
    target: str,
    checkpoint: str,
    language: str = LANGUAGE,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Stream posts from new archive files into the verified corpus."""
    messages = _parse_message_lines(stream_archive_lines(spark, archive, batch_bytes))
    return corpora.stream_verified_posts(messages, target, checkpoint, language, every)


def follow_scores(
    spark: SparkSession,
    model_path: str,
    archive: str,
    target: str,
    checkpoint: str,
    language: str = LANGUAGE,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Start a streaming query that scores posts as archive files arrive."""
    messages = _parse_message_lines(stream_archive_lines(spark, archive, batch_bytes))
    return corpora.stream_scores(
        messages, model_path, target, checkpoint, language, every=every
    )


def follow_hourly_counts(
    spark: SparkSession,
    archive: str,
    target: str,
    checkpoint: str,
    language: str = LANGUAGE,
    month: str = PERIOD,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Incrementally update a table of archive post counts by posting hour."""
    messages = _parse_message_lines(stream_archive_lines(spark, archive, batch_bytes))
    return counts.stream_hourly_counts(
        messages, target, checkpoint, language, month, every
    )


def follow_account_counts(
    spark: SparkSession,
    dumps: str,
    target: str,
    checkpoint: str,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Incrementally update a table of post counts by flagged account."""
    files = stream_dumps(spark, dumps, batch_bytes)
    read_files = partial(read_dumps, file_column="source_file")
    return counts.stream_posts_per_account(files, target, checkpoint, every, read_files)


def read_hourly_counts(spark: SparkSession, table: str) -> DataFrame:
    """Read the current snapshot of the table written by follow-hourly-counts."""
    return counts.hourly_counts_table(table).read(spark).orderBy("posted_hour")


def read_account_counts(spark: SparkSession, table: str) -> DataFrame:
    """Read the current snapshot of the table written by follow-account-counts."""
    return counts.account_counts_table(table).read(spark)


def _parse_message_lines(lines: DataFrame) -> DataFrame:
    return parse_messages(lines).drop("line", "file_name")
