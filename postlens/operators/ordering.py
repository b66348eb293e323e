"""Exact order statistics computed without shuffling an entire group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    col,
    collect_list,
    count,
    from_json,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType

from postlens.workspace import materialize, get_shuffle_partitions

_SAMPLES_PER_SLICE = 200
_MAX_SAMPLES = 1_000_000


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    weight_cols: Sequence[str],
    slices: int | None = None,
) -> DataFrame:
    """For each weight ``w``, add its per-group cumulative sum ``w_running`` and total ``w_total``.

    Rows are summed in ascending ``order_by`` order. Tied rows go to the same task in arbitrary
    order, so pre-aggregate equal values or add a tiebreaker column. ``df`` is scanned more than
    once, so it should be materialised.

    A window over ``by`` would sort each group in a single task. Instead, rows are split into evenly
    sized ranges and shuffled once. Each range is summed independently, starting from an offset row
    holding the sum of the preceding ranges, so the group-wide window only processes one row per
    range. The result is sorted, with one range per partition.
    """
    slices = slices or get_shuffle_partitions(df.sparkSession)
    bucketed = df.withColumn(
        "_slice", _range_partition_id(df, struct(*by, *order_by), slices)
    )

    group_window = Window.partitionBy(*by).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        bucketed.groupBy(*by, "_slice")
        .agg(*[F.sum(name).alias(name) for name in weight_cols])
        .select(
            *by,
            "_slice",
            lit(True).alias("_opening"),
            *[
                F.sum(name).over(full_window).alias(f"{name}_total")
                for name in weight_cols
            ],
            *[F.sum(name).over(preceding_window).alias(name) for name in weight_cols],
        )
    )

    running_window = (
        Window.partitionBy("_slice", *by)
        .orderBy(asc_nulls_last("_opening"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {
        f"{name}_running": F.sum(name).over(running_window) for name in weight_cols
    }
    totals = {
        f"{name}_total": F.max(f"{name}_total").over(running_window)
        for name in weight_cols
    }
    return (
        bucketed.unionByName(offsets, allowMissingColumns=True)
        .repartitionById(slices, "_slice")
        .withColumns(running_sums | totals)
        .filter(isnull("_opening"))
        .select(*df.columns, *running_sums, *totals)
    )


def _range_partition_id(df: DataFrame, key: Column, slices: int) -> Column:
    """Return the zero-based partition id of ``key`` among ``slices`` ranges of similar size.

    The bounds are sampled and embedded in the query plan as a literal, so they are identical for
    every downstream consumer and across task retries.
    """
    keys = df.select(key.alias("key"))
    n_samples = min(_SAMPLES_PER_SLICE * slices, _MAX_SAMPLES)
    sample = keys.sample(min(1.0, n_samples / max(df.count(), 1)), seed=0)
    sorted_sample = sample.agg(sort_array(collect_list("key")).alias("keys"))
    quantile_lambda = f"n -> to_json(get(keys, int(n * size(keys) div {slices})))"
    bounds_expr = (
        f"array_join(transform(sequence(1L, {slices}), {quantile_lambda}), ',')"
    )
    bounds_json = sorted_sample.selectExpr(bounds_expr).first()[0]
    bounds = from_json(lit(f"[{bounds_json}]"), ArrayType(keys.schema["key"].dataType))

    def binary_search_step(index: Column, step: Column) -> Column:
        return when(
            try_element_at(bounds, index + step) <= key, index + step
        ).otherwise(index)

    step_sizes = [2**power for power in reversed(range(slices.bit_length()))]
    return aggregate(lit(step_sizes), lit(0), binary_search_step)


def cumulative_value_counts(
    df: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    """Count each non-null value per group as ``n``, and add ``n_running`` and ``n_total``."""
    counts = (
        df.filter(isnotnull(value_col))
        .groupBy(*by, value_col)
        .agg(count("*").alias("n"))
    )
    return with_running_totals(materialize(counts), by, [value_col], ["n"])


def median_from_counts(value: Column) -> Column:
    """Aggregate the output of `cumulative_value_counts` to the exact median.

    For an even count, this is the mean of the two middle values.
    """
    twice_running = 2 * col("n_running")
    total = col("n_total")
    lower = F.min(when(twice_running >= total, value))
    upper = F.min(when(twice_running > total, value))
    return (lower.cast("double") + upper.cast("double")) / 2
