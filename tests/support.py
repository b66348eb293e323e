"""Shared test helpers."""

import bz2
import contextlib
import csv
import io
import json
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from postlens.schemas import DUMP_COLUMNS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "INTEGER[]": "array<int>"}


def rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples."""
    return sort_nulls_first(map(tuple, df.collect()))


def values(df: DataFrame, column) -> list:
    """Collect the values of a column or expression, preserving row order."""
    return [row[0] for row in df.select(column).collect()]


def sort_nulls_first(tuples) -> list[tuple]:
    """Sort tuples in ascending order with nulls first."""
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_same_rows(actual, expected) -> None:
    """Assert that rows are equal, ignoring order and allowing a small tolerance for floats."""
    actual = sort_nulls_first(map(tuple, actual))
    expected = sort_nulls_first(map(tuple, expected))
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the DuckDB result of ``sql``."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        assert df.dtypes == list(zip(result.columns, types)), f"{df.dtypes} != {types}"
        assert_same_rows(df.collect(), result.fetchall())


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-14)
    return got == wanted


@contextlib.contextmanager
def setting(spark: SparkSession, name: str, value):
    """Temporarily set a Spark config option, resetting it to its default on exit."""
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def write_files(root: Path, contents: dict[str, str]) -> str:
    """Write text files under ``root`` without newline translation, compressing ``.bz2`` files."""
    for name, text in contents.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            bz2.compress(text.encode()) if name.endswith(".bz2") else text.encode()
        )
    return str(root)


def snapshot_files(root: Path) -> dict[str, tuple]:
    """Map each file path under ``root`` to its content and modification time."""
    files = (path for path in root.rglob("*") if path.is_file())
    return {str(path): (path.read_bytes(), path.stat().st_mtime_ns) for path in files}


def read_output_text(output_dir: Path) -> str:
    """Return the concatenated text of the part files in ``output_dir``."""
    return "".join(
        part.read_bytes().decode() for part in sorted(output_dir.glob("part-*"))
    )


def read_output_lines(output_dir: Path) -> list[str]:
    return sorted(read_output_text(output_dir).split("\n")[:-1])


def make_post_line(text: str | None, verified: bool | None = True, **fields) -> str:
    """Build a JSON archive line containing a synthetic post."""
    user = {"id": 1, "followers_count": 10, "friends_count": 20, "verified": verified}
    return (
        json.dumps({"id": 1, "lang": "tr", "text": text, "user": user} | fields) + "\n"
    )


def make_dump_text(*records: dict) -> str:
    """Build a CSV dump of synthetic records, with defaults that pass the extraction filters."""
    defaults = {
        "tweet_language": "tr",
        "is_retweet": "false",
        "tweet_time": "2020-01-05 10:00",
    }
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, DUMP_COLUMNS)
    writer.writeheader()
    writer.writerows(defaults | record for record in records)
    return buffer.getvalue()
