"""File system utilities that use Spark's Hadoop configuration and credentials."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class FileSystem:
    """Hadoop FileSystem wrapper for ``location``. Use it for markers and folders, not for data."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path(location).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def measure(self, path: str) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes for a path."""
        summary = self._files.getContentSummary(self._path(path))
        return summary.getFileCount(), summary.getLength()

    def glob(self, pattern: str) -> list[str]:
        matches = self._files.globStatus(self._path(pattern)) or []
        return [match.getPath().toString() for match in matches]

    def write(self, path: str, content: bytes = b"") -> None:
        """Create or overwrite a small file, creating parent folders as needed."""
        stream = self._files.create(self._path(path), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def make_folder(self, path: str) -> None:
        self._files.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        if self.exists(target) or not self._files.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"could not move {source} to {target}")

    def folder_until_exit(self, parent: str, prefix: str) -> str:
        """Create a temporary folder under ``parent`` that is deleted when the application exits."""
        folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(folder)
        self._files.deleteOnExit(self._path(folder))
        return folder

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Yield a staging path under ``parent``, hidden from readers and deleted on block exit."""
        folder = f"{parent}/_staging-{uuid.uuid4().hex}"
        try:
            yield folder
        finally:
            self._files.delete(self._path(folder), True)


def limit_listing_parallelism(spark: SparkSession) -> None:
    """Limit parallel file listing to one task per core, unless the session already configures it.

    By default, Spark starts one task per path, and each task result is many times larger than the
    file status it contains. The setting is not restored, since streams read it for every batch.
    """
    if spark.conf.get(LISTING_TASKS_SETTING, None) is None:
        spark.conf.set(LISTING_TASKS_SETTING, spark.sparkContext.defaultParallelism)


def require_separate_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise ValueError if ``target`` equals or contains ``source``, to avoid overwriting input."""
    source_uri = FileSystem(spark, source).qualified(source)
    target_uri = FileSystem(spark, target).qualified(target).rstrip("/")
    if f"{source_uri}/".startswith(f"{target_uri}/"):
        raise ValueError(f"writing to {target} would overwrite {source}")
