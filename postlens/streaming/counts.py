"""Streaming queries that maintain tables of running counts.

Each micro-batch is aggregated independently and merged into a `CountTable`. The queries are
therefore stateless and need no watermark: late rows are always counted, and keys never expire.
Partial aggregation before the shuffle prevents hot keys from causing skew.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, format_string, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from postlens.defaults import LANGUAGE, PERIOD
from postlens.functions.dates import feed_hour
from postlens.operators.curation import (
    has_verified_author,
    matches_language,
    is_original_message,
)
from postlens.schemas import ACCOUNT_KEY
from postlens.streaming.sinks import CountTable, create_checkpointed_writer


def hourly_counts_table(path: str) -> CountTable:
    """Return the table that `stream_hourly_counts` maintains at ``path``."""
    count_columns = ("n_posts", "n_kept", "n_verified", "n_late")
    schema = ", ".join(
        ["posted_hour string", *(f"{name} bigint" for name in count_columns)]
    )
    return CountTable(
        path, schema, ["posted_hour"], dict.fromkeys(count_columns, "sum")
    )


def account_counts_table(path: str) -> CountTable:
    """Return the table that `stream_posts_per_account` maintains at ``path``."""
    value_schema = "n_posts bigint, first_file string, last_file string"
    schema = f"userid string, account_creation_date string, {value_schema}"
    aggregations = {"n_posts": "sum", "first_file": "min", "last_file": "max"}
    return CountTable(path, schema, ACCOUNT_KEY, aggregations)


def stream_hourly_counts(
    messages: DataFrame,
    target: str,
    checkpoint: str,
    language: str = LANGUAGE,
    month: str = PERIOD,
    every: str | None = None,
) -> StreamingQuery:
    """Count posts by event-time hour (UTC), updating the counts as late posts arrive.

    ``n_kept`` counts original posts in ``language``, and ``n_verified`` counts the subset by
    verified authors. A post is late if its archive partition, interpreted within ``month``, is
    later than the hour it was posted in.
    """
    arrival_hour = format_string("%s-%s %s:00", lit(month), "day", "hour")
    is_eligible = matches_language("lang", language) & is_original_message(messages)
    # Spark cannot prune columns through foreachBatch, so select the required ones first.
    flags_df = messages.withColumn("posted_hour", feed_hour("created_at")).select(
        "posted_hour",
        is_eligible.alias("kept"),
        (is_eligible & has_verified_author()).alias("verified"),
        (arrival_hour > col("posted_hour")).alias("late"),
    )

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
        flag_counts = [
            count_if(name).alias(f"n_{name}") for name in ("kept", "verified", "late")
        ]
        by_hour = batch_df.filter(isnotnull("posted_hour")).groupBy("posted_hour")
        counts = by_hour.agg(count("*").alias("n_posts"), *flag_counts)
        hourly_counts_table(target).add(counts, batch_id)

    return (
        create_checkpointed_writer(flags_df, checkpoint, every)
        .foreachBatch(upsert_counts)
        .start()
    )


def stream_posts_per_account(
    stream_df: DataFrame,
    target: str,
    checkpoint: str,
    every: str | None = None,
    read_batch: Callable[[DataFrame], DataFrame | None] = lambda df: df,
) -> StreamingQuery:
    """Maintain the record count and the first and last source file for each account.

    ``read_batch`` converts each micro-batch of ``stream_df`` to records with a ``source_file``
    column. By default, the stream must already contain such records.
    """

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
        if (records := read_batch(batch_df)) is not None:
            counts = records.groupBy(*ACCOUNT_KEY).agg(
                count("*").alias("n_posts"),
                F.min("source_file").alias("first_file"),
                F.max("source_file").alias("last_file"),
            )
            account_counts_table(target).add(counts, batch_id)

    return (
        create_checkpointed_writer(stream_df, checkpoint, every)
        .foreachBatch(upsert_counts)
        .start()
    )
