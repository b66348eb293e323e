"""Checkpointed stream writers and a merge-on-read table for running counts."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from postlens.schemas import BATCH_COLUMN
from postlens.sources.filesystem import FileSystem
from postlens.sources.text_folders import list_committed_folders


def create_checkpointed_writer(
    df: DataFrame, checkpoint: str, every: str | None
) -> DataStreamWriter:
    """Create a checkpointed writer with trigger interval ``every``, or availableNow if unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return df.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger)


def write_batches(
    df: DataFrame,
    overwrite_fn: Callable[[DataFrame, str], None],
    target: str,
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Write each micro-batch to ``<target>/batch=<batch_id>`` using ``overwrite_fn``.

    A batch retried after a failure keeps its ID, so the write is idempotent.
    """
    FileSystem(df.sparkSession, target).make_folder(target)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        overwrite_fn(batch_df, f"{target}/{BATCH_COLUMN}={batch_id}")

    return (
        create_checkpointed_writer(df, checkpoint, every)
        .foreachBatch(write_batch)
        .start()
    )


@dataclass(frozen=True)
class CountTable:
    """A merge-on-read table with one row per key. Null is a valid key value.

    Each update writes only its own rows to ``changes/<batch_id>``. Reads merge the latest snapshot
    in ``totals/<batch_id>`` with later changes, using each column's SQL aggregate from ``combine``.
    Changes are compacted into a new snapshot once there are at least ``min_changes`` and they are
    as large as the previous snapshot, or once there are ``max_changes``. Folders older than the
    latest snapshot are never read again and can be deleted.
    """

    path: str
    schema: str
    key: Sequence[str]
    combine: Mapping[str, str]
    min_changes: int = 10
    max_changes: int = 1000

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first update."""
        totals, changes = self._current_folders(spark)
        df = spark.read.schema(self.schema).parquet(*totals, *changes)
        agg_exprs = [
            expr(f"{agg_fn}({name}) AS {name}") for name, agg_fn in self.combine.items()
        ]
        return df.groupBy(*self.key).agg(*agg_exprs)

    def add(self, counts: DataFrame, batch_id: int) -> None:
        """Upsert counts, aggregating with existing keys. The latest batch is safe to retry."""
        spark = counts.sparkSession
        counts.write.parquet(f"{self.path}/changes/{batch_id}", "overwrite")
        totals, changes = self._current_folders(spark)
        fs = FileSystem(spark, self.path)

        def get_size(folders: list[str]) -> int:
            return sum(fs.measure(folder)[1] for folder in folders)

        should_compact = len(changes) >= self.min_changes and get_size(
            changes
        ) >= get_size(totals)
        if should_compact or len(changes) >= self.max_changes:
            self.read(spark).write.parquet(
                f"{self.path}/totals/{batch_id}", "overwrite"
            )

    def _current_folders(self, spark: SparkSession) -> tuple[list[str], list[str]]:
        """Return the latest committed snapshot, if any, and the committed changes after it."""

        def get_batch_id(folder: str) -> int:
            return int(folder.rpartition("/")[2])

        totals = sorted(
            list_committed_folders(spark, f"{self.path}/totals/*"), key=get_batch_id
        )[-1:]
        last_compacted_id = max(map(get_batch_id, totals), default=-1)
        changes = list_committed_folders(spark, f"{self.path}/changes/*")
        return totals, [
            folder for folder in changes if get_batch_id(folder) > last_compacted_id
        ]
