"""Readers for Parquet tables stored at ``<data_dir>/<name>.parquet`` as a file or a folder."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline
from pyspark.sql.types import StructType

from postlens.functions.planning import nested_literal
from postlens.sources.filesystem import FileSystem

_ROW_GROUP_BYTES = 128 * 2**20
_MIN_TASK_BYTES = 128 * 2**10

# Maximum input size per micro-batch, which bounds how much is reprocessed after a failure.
BATCH_BYTES = 256 * 2**30


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table. Set ``spread`` to repartition a small table before expensive per-row work.

    Parquet reads are split by row group, so a small table would leave most cores idle. Only tables
    too small to give every core a row group are repartitioned; larger ones are not shuffled.
    """
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    if not spread:
        return df
    n_files, n_bytes = FileSystem(spark, path).measure(path)
    n_cores = spark.sparkContext.defaultParallelism
    if n_files < n_cores and _MIN_TASK_BYTES < n_bytes < n_cores * _ROW_GROUP_BYTES:
        return df.repartition(min(n_cores, math.ceil(n_bytes / _MIN_TASK_BYTES)))
    return df


def stream_options(batch_bytes: int) -> dict:
    """Return file stream options, raising ``maxFileAge`` so very late files are not ignored."""
    return {"maxBytesPerTrigger": batch_bytes, "maxFileAge": "36500d"}


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a table as a stream, picking up files as they are added."""
    schema = read_table(spark, data_dir, name).schema
    # A file stream source only accepts a single file through a glob, hence the braces.
    pattern = table_path(data_dir, f"{{{name}}}")
    return (
        spark.readStream.schema(schema)
        .options(**stream_options(batch_bytes))
        .parquet(pattern)
    )


def create_small_table(
    spark: SparkSession, rows: Sequence[dict], schema: str
) -> DataFrame:
    """Build a small DataFrame, such as a job report, from literals to avoid a Python worker."""
    row_type = StructType.fromDDL(schema).simpleString()
    return spark.range(1, numPartitions=1).select(
        inline(nested_literal(rows, f"array<{row_type}>"))
    )
