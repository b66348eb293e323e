"""Readers and writers for the CSV dialect shared by dumps, account lists and canonical corpora.

Files are UTF-8 with a header. Quotes inside quoted fields are doubled, a backslash is a literal
character, and a record ends at LF or CRLF outside quotes.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bitwise_not, col, expr, when
from pyspark.sql.types import StringType, StructField, StructType

from postlens.functions.planning import evaluate_once
from postlens.functions.strings import file_name, parse_count
from postlens.schemas import BATCH_COLUMN, CANONICAL_COLUMNS, COUNT_COLUMNS
from postlens.sources.filesystem import limit_listing_parallelism
from postlens.sources.tables import BATCH_BYTES, stream_options

# Set lineSep explicitly, since auto-detection also rewrites line breaks inside quoted fields.
_READ_OPTIONS = {
    "header": True,
    "multiLine": True,
    "lineSep": "\n",
    "escape": '"',
    # This defaults to NUL, which would strip NUL characters from quoted fields.
    "charToEscapeQuoteEscaping": '"',
}
_FILE_HASH = "xxhash64(_metadata.file_path)"

WRITE_OPTIONS = {
    "header": True,
    "quoteAll": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": True,
    "ignoreTrailingWhiteSpace": True,
}


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    file_column: str | None = None,
    trust_header: bool = False,
) -> DataFrame:
    """Read CSV files, folders or globs that share a header, with all columns as strings.

    Values are neither trimmed nor cast, and empty values become null. Short records are padded with
    nulls and long ones are truncated. A selected column in the wrong position raises an error.
    If set, ``file_column`` names an extra first column containing the source file name.

    Each file is parsed with its own line ending, which is detected by an initial scan.
    ``trust_header`` skips that scan if the header ends in LF and assumes that all records do too,
    as is the case for corpora written by this module.
    """
    limit_listing_parallelism(spark)
    header = spark.read.options(**_READ_OPTIONS).csv(path, multiLine=False).columns
    schema = _string_schema([name.removesuffix("\r") for name in header])
    all_lf = trust_header and schema.names == header
    crlf_predicates = {} if all_lf else _build_crlf_predicates(spark, path)
    # Spark adds an index to empty and duplicate column names, which would fail header validation.
    has_renamed_columns = any(
        name.endswith(str(index)) for index, name in enumerate(schema.names)
    )

    def read_files(predicate: str, **options) -> DataFrame:
        reader = spark.read.options(**_READ_OPTIONS, enforceSchema=has_renamed_columns)
        records = reader.csv(path, schema, **options)
        return records.filter(predicate).selectExpr("_metadata.file_path AS _path", "*")

    records = read_files(f"NOT ({' OR '.join(['false', *crlf_predicates.values()])})")
    if "crlf" in crlf_predicates:
        records = records.union(read_files(crlf_predicates["crlf"], lineSep="\r\n"))
    if "mixed" in crlf_predicates:
        mixed_df = read_files(crlf_predicates["mixed"], enforceSchema=True)
        records = records.union(_strip_trailing_cr(mixed_df))
    metadata_columns = [file_name("_path").alias(file_column)] if file_column else []
    return records.select(*metadata_columns, "*").drop("_path")


def stream_dumps(
    spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the ``path`` of each new non-empty dump in a folder, for use with `read_dumps`."""
    limit_listing_parallelism(spark)
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    files = spark.readStream.load(
        folder, "binaryFile", schema, **stream_options(batch_bytes)
    )
    return files.filter(col("length") > 0).select("path")


def read_dumps(files: DataFrame, file_column: str | None = None) -> DataFrame | None:
    """Read the records for one `stream_dumps` micro-batch, or return None if it has no files."""
    paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", row.path) for row in files.collect()]
    return read_csv(files.sparkSession, paths, file_column) if paths else None


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite a CSV folder, quoting every field and trimming surrounding whitespace.

    With ``partition_by``, only the partitions present in ``df`` are overwritten.
    """
    writer = df.write.mode("overwrite").options(**WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option(
            "partitionOverwriteMode", "dynamic"
        )
    writer.csv(path)


def read_canonical(spark: SparkSession, path: str) -> DataFrame:
    """Read a canonical corpus written by `write_csv` or a stream, parsing counts as numbers."""
    posts = (
        spark.read.schema(_string_schema(CANONICAL_COLUMNS))
        .options(**_READ_OPTIONS)
        .csv(path)
    )
    counts = {name: parse_count(name) for name in COUNT_COLUMNS}
    return posts.drop(BATCH_COLUMN).withColumns(counts)


def _string_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in columns])


def detect_line_endings(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Detect the record terminators (``has_crlf``, ``has_lf``) in each ``file`` (a path hash).

    A line ends a record if the cumulative quote count is even. Large files are scanned in splits,
    and each block of 64 lines is aggregated into bitmasks so that only the masks are shuffled.
    """
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        f"{_FILE_HASH} AS file",
        "_metadata.file_size",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS number",
        "octet_length(value) + 1 AS n_bytes",
        """octet_length(value) - octet_length(replace(value, '"')) AS n_quotes""",
        r"endswith(value, '\r') AS crlf",
    )

    def build_bitmask(condition: str) -> Column:
        return expr(f"bit_or(shiftleft(bigint({condition}), int(number % 64)))")

    blocks = lines.groupBy(
        "file", "file_size", "split", expr("number div 64 AS block")
    ).agg(
        build_bitmask("n_quotes % 2 = 1").alias("odd"),
        build_bitmask("crlf").alias("crlf"),
        build_bitmask("NOT crlf").alias("lf"),
        F.sum("n_bytes").alias("n_bytes"),
    )
    file_window = Window.partitionBy("file").orderBy("split", "block")
    starts_in_quotes = (
        F.sum(bit_count("odd")).over(file_window) - bit_count("odd")
    ) % 2 == 1
    # Prefix XOR: doubling shifts set each bit to the parity of all bits up to and including it.
    prefix_xor = expr(
        "aggregate(array(1, 2, 4, 8, 16, 32), odd, (m, n) -> m ^ shiftleft(m, n))"
    )
    record_ends = when(starts_in_quotes, prefix_xor).otherwise(bitwise_not(prefix_xor))
    # If the last line has no terminator, the line lengths sum to one byte more than the file size.
    n_lf = "sum(bit_count(record_ends & lf)) - int(sum(n_bytes) = file_size + 1)"
    return (
        blocks.withColumn("record_ends", record_ends)
        .groupBy("file", "file_size")
        .agg(
            expr("any((record_ends & crlf) != 0) AS has_crlf"),
            expr(f"{n_lf} > 0 AS has_lf"),
        )
    )


def _build_crlf_predicates(
    spark: SparkSession, path: str | list[str]
) -> dict[str, str]:
    """Build SQL predicates for files where all (``crlf``) or some (``mixed``) rows end in CRLF."""
    file_hashes: dict[str, list[str]] = {}
    for row in detect_line_endings(spark, path).filter("has_crlf").collect():
        file_hashes.setdefault("mixed" if row.has_lf else "crlf", []).append(
            f"{row.file}L"
        )
    return {
        kind: f"{_FILE_HASH} IN ({', '.join(hashes)})"
        for kind, hashes in file_hashes.items()
    }


def _strip_trailing_cr(records: DataFrame) -> DataFrame:
    """Drop empty CRLF lines and trailing CRs from mixed-ending files that were split on LF.

    For these files only, a quoted CR at the end of a record's last value can be mistaken for part
    of the line ending.
    """
    columns = ["`" + name.replace("`", "``") + "`" for name in records.columns[1:]]
    last_value = f"coalesce({', '.join(reversed(columns))})"
    cases = [
        f"WHEN {name} IS NOT NULL THEN {index}" for index, name in enumerate(columns)
    ]
    last_index = f"CASE {' '.join(reversed(cases))} END"
    # A value containing a comma, quote or line break must have been quoted, so its CR is data.
    has_extra_cr = (
        rf"""endswith({last_value}, '\r') AND {last_value} RLIKE r'\A[^,"\r\n]*\r\z'"""
    )
    cleaned_columns = [
        rf"if(_left_at = {index}, nullif(replace({name}, '\r'), ''), {name}) AS {name}"
        for index, name in enumerate(columns)
    ]
    return (
        records.withColumn(
            "_left_at", evaluate_once(expr(f"if({has_extra_cr}, {last_index}, -1)"))
        )
        .filter(rf"_left_at <> 0 OR {columns[0]} <> '\r'")
        .selectExpr("_path", *cleaned_columns)
    )
