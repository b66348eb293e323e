"""Jobs that profile raw input and quarantine invalid records before processing."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from postlens.defaults import ALL_HOURS, LANGUAGE, RECORD_DAYS
from postlens.operators import accounts
from postlens.operators.coverage import count_hourly_contents
from postlens.operators.validation import (
    LINE_KINDS,
    with_validation_errors,
    with_line_kind,
)
from postlens.plans.reporting import log_report
from postlens.sources.archive import expand_hours, read_archive_lines
from postlens.sources.csv_files import read_csv
from postlens.workspace import materialize, map_concurrently


@dataclass(frozen=True)
class CreationReport:
    """An account list's schema, row count and ``month, n_accounts, position`` histogram."""

    schema: str
    n_rows: int
    months: DataFrame


@dataclass(frozen=True)
class DatasetReport:
    """The schemas of an account list and its dumps, and one row of ``n_listed, n_posting``."""

    accounts_schema: str
    posts_schema: str
    counts: DataFrame


def account_creation_report(spark: SparkSession, account_list: str) -> CreationReport:
    """Count the accounts in a CSV list by creation month, sorted by month."""
    listed_accounts = read_csv(spark, account_list)
    histogram = materialize(accounts.accounts_per_month(listed_accounts))
    n_rows = histogram.agg(F.sum("n_accounts")).first()[0] or 0
    months = accounts.add_month_position(histogram)
    return log_report(
        CreationReport(listed_accounts.schema.simpleString(), n_rows, months)
    )


def examine_dataset(
    spark: SparkSession, account_list: str, dumps: str
) -> DatasetReport:
    """Compare the row count of a CSV account list with the number of accounts in the dumps."""
    listed_accounts, records = map_concurrently(
        spark, partial(read_csv, spark), (account_list, dumps)
    )
    schemas = listed_accounts.schema.simpleString(), records.schema.simpleString()
    return log_report(
        DatasetReport(*schemas, accounts.account_counts(listed_accounts, records))
    )


def describe_archive_slice(
    spark: SparkSession,
    archive: str,
    days: Iterable[str | int] = RECORD_DAYS,
    hours: Iterable[str | int] = ALL_HOURS,
    language: str = LANGUAGE,
) -> DataFrame:
    """Count files, JSON objects and posts in ``language`` for each requested day and hour."""
    requested_hours = expand_hours(days, hours)
    return count_hourly_contents(
        read_archive_lines(spark, archive, requested_hours), requested_hours, language
    )


def quarantine_records(
    records: DataFrame, valid_path: str, quarantine_path: str
) -> DataFrame:
    """Overwrite two Parquet tables: valid dump records, and invalid ones with their ``reasons``.

    Parquet preserves the input values exactly. Returns the stored quarantine table.
    """
    spark = records.sparkSession
    validated = with_validation_errors(records)
    is_valid = col("reasons") == ""
    outputs = {
        valid_path: validated.filter(is_valid).drop("reasons"),
        quarantine_path: validated.filter(~is_valid),
    }
    if len(outputs) < 2:
        raise ValueError("valid and faulty records need separate folders")
    map_concurrently(
        spark, lambda path: outputs[path].write.parquet(path, "overwrite"), outputs
    )
    return spark.read.schema(validated.schema).parquet(quarantine_path)


def quarantine_archive_lines(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Overwrite a Parquet table with the malformed lines, and return hourly counts by line kind.

    The archive is decompressed once: a single aggregation reduces valid lines to counts and
    retains the content of malformed ones.
    """
    is_malformed = col("kind") == "broken"
    detail_columns = [
        when(is_malformed, col(name)).alias(name) for name in ("file_name", "line")
    ]
    # Salt malformed lines with their partition ID so that no group exceeds one input partition.
    partition_id = when(is_malformed, spark_partition_id()).alias("task")
    line_counts = materialize(
        with_line_kind(lines)
        .select("day", "hour", "kind", *detail_columns, partition_id)
        .groupBy("day", "hour", "kind", "file_name", "line", "task")
        .agg(count("*").alias("n"))
    )
    malformed_lines = line_counts.filter(is_malformed).withColumn(
        "copy", explode(sequence(lit(1), "n"))
    )
    malformed_lines.select("day", "hour", "file_name", "line").write.parquet(
        quarantine_path, "overwrite"
    )

    def count_kind(kind: str) -> Column:
        return F.sum(when(col("kind") == kind, col("n")).otherwise(0)).alias(
            f"n_{kind}"
        )

    return line_counts.groupBy("day", "hour").agg(*map(count_kind, LINE_KINDS))
