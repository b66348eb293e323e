"""Streaming queries that append to a folder. They are stateless, so late rows are never dropped.

Read the output from its root path to exclude uncommitted files left by an interrupted batch.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from postlens.defaults import LANGUAGE, PERIOD
from postlens.ml.store import score_with_saved_models, snapshot_models
from postlens.operators.curation import build_flagged_corpus, build_verified_corpus
from postlens.operators.suspects import select_scorable_posts
from postlens.plans.shrinking import shrink_lines
from postlens.sources.csv_files import WRITE_OPTIONS, read_dumps, write_csv
from postlens.streaming.sinks import create_checkpointed_writer, write_batches

SCORE_SCHEMA = (
    "id bigint, author_id bigint, day string, hour string, model_id bigint, margin double,"
    " probability double, prediction int"
)


def stream_shrink_archive(
    lines: DataFrame,
    target: str,
    checkpoint: str,
    language: str = LANGUAGE,
    every: str | None = None,
) -> StreamingQuery:
    """Filter archive lines to original posts in one language and append to hourly partitions."""
    writer = create_checkpointed_writer(
        shrink_lines(lines, language), checkpoint, every
    )
    return writer.partitionBy("day", "hour").start(target, "text")


def stream_flagged_posts(
    dumps: DataFrame,
    target: str,
    checkpoint: str,
    language: str = LANGUAGE,
    period: str = PERIOD,
    every: str | None = None,
) -> StreamingQuery:
    """Append posts from the files listed by `stream_dumps` to the canonical flagged corpus."""

    def write_corpus(files: DataFrame, path: str) -> None:
        if (records := read_dumps(files)) is not None:
            write_csv(build_flagged_corpus(records, language, period), path)

    return write_batches(dumps, write_corpus, target, checkpoint, every)


def stream_verified_posts(
    messages: DataFrame,
    target: str,
    checkpoint: str,
    language: str = LANGUAGE,
    every: str | None = None,
) -> StreamingQuery:
    """Append incoming posts by verified authors to their canonical CSV corpus."""
    writer = create_checkpointed_writer(
        build_verified_corpus(messages, language), checkpoint, every
    )
    return writer.options(**WRITE_OPTIONS).start(target, "csv")


def stream_scores(
    messages: DataFrame,
    model_path: str,
    target: str,
    checkpoint: str,
    language: str = LANGUAGE,
    encoders: Sequence[str] | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Score incoming original posts and append the results to a Parquet table with `SCORE_SCHEMA`.

    Supports any number of models, using a snapshot taken when the stream starts.
    """
    models = snapshot_models(messages.sparkSession, model_path, encoders)

    def write_scores(posts: DataFrame, path: str) -> None:
        score_with_saved_models(posts, models).drop("tweet_text").write.parquet(
            path, "overwrite"
        )

    return write_batches(
        select_scorable_posts(messages, language),
        write_scores,
        target,
        checkpoint,
        every,
    )
