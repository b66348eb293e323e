"""Helpers for persisting intermediate results to shared storage and running actions concurrently."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from postlens.sources.filesystem import FileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Item = TypeVar("Item")
Result = TypeVar("Result")


def shared_root(spark: SparkSession) -> str:
    """The folder that every node can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder,
    which is removed when the process ends.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all nodes share"
            )
        sc.setCheckpointDir(configured_dir or _temporary_folder())
    return configured_dir or sc.getCheckpointDir()


def _temporary_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="postlens-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a subdirectory of the shared directory that is deleted when the application exits."""
    root = shared_root(spark).rstrip("/")
    return FileSystem(spark, root).folder_until_exit(root, prefix)


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory, truncating its lineage."""
    shared_root(frame.sparkSession)
    return frame.checkpoint()


def store(frame: DataFrame, prefix: str) -> DataFrame:
    """Write ``frame`` to a Parquet table in the shared directory and read it back.

    Unlike a checkpoint, the table has size statistics and supports column pruning. It is
    deleted when the application exits.
    """
    spark = frame.sparkSession
    table_path = f"{create_scratch_dir(spark, prefix)}/table"
    frame.write.parquet(table_path, compression="zstd")
    return spark.read.schema(frame.schema).parquet(table_path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, raised if needed to use every core."""
    configured_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured_partitions, spark.sparkContext.defaultParallelism)


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    threads: int = 4,
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool, inheriting the caller's job group."""
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_actions_concurrently(
    spark: SparkSession, *actions: Callable[[], object]
) -> list:
    """Run independent actions concurrently and return their results in input order."""
    return map_concurrently(spark, lambda action: action(), actions, len(actions))
