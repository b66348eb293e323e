"""Python worker setup and Arrow UDF helpers for the operators in this package."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

import postlens
from postlens.sources.filesystem import FileSystem
from postlens.workspace import create_scratch_dir

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20

_prepared_app_ids: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Ship postlens to the workers and set a byte limit on Arrow batches if none is configured.

    Spark's default batch size of 10,000 rows suits numeric data. With full documents it would make
    worker memory usage depend on document length.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    sc = spark.sparkContext
    package_dir = Path(postlens.__file__).parent
    # If the package is not a directory, it came from an archive that Spark already distributed.
    if sc.applicationId not in _prepared_app_ids and package_dir.is_dir():
        zip_path = f"{create_scratch_dir(spark, 'code')}/postlens-workers.zip"
        FileSystem(spark, zip_path).write(zip_path, _zip_package(package_dir))
        sc.addPyFile(zip_path)
        _prepared_app_ids.add(sc.applicationId)


def sanitize_utf8(col_name: str) -> Column:
    """Replace invalid UTF-8 sequences in a string column with U+FFFD, keeping the column name.

    Spark allows arbitrary bytes in strings, and crawled text is often malformed. Python and Arrow
    reject invalid UTF-8, so a single corrupt page would fail the whole job.
    """
    return make_valid_utf8(col_name).alias(col_name)


def release_memory_after(batches: Iterator) -> Iterator:
    """Yield a task's input batches, then release unused Arrow memory to the OS.

    Workers are reused across tasks, and Arrow's default allocator would keep each at peak memory.
    """
    pa.set_memory_pool(pa.system_memory_pool())
    yield from batches
    pa.system_memory_pool().release_unused()


def map_column(
    column: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply a function to a column, one Arrow batch at a time. Call `prepare_workers` first."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func, release_memory_after(batches))

    apply.__name__ = func.__name__
    return arrow_udf(apply, return_type)(column)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Map each non-empty Arrow batch to a dict of columns, which must be in ``schema`` order."""
    prepare_workers(df.sparkSession)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in release_memory_after(batches):
            if batch.num_rows:
                yield pa.record_batch(func(batch))

    return df.mapInArrow(apply, schema)


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches, yielding each chunk once it reaches ``min_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            chunk = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield chunk
    if buffer:
        yield pa.concat_batches(buffer)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
