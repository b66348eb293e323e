"""Joins that keep partitions balanced when join keys are skewed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from postlens.workspace import get_shuffle_partitions

MAX_BROADCAST_IDS = 1_000_000


def skew_join(
    df: DataFrame,
    groups: DataFrame,
    on: str,
    salt_by: Column | str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``groups``, salting hot keys to spread them across shuffle partitions.

    ``groups`` is a materialised table with one row per join key. Its ``size`` column, or that of
    ``sizes`` if given, holds the key's row count and is dropped from the output. With ``n``
    partitions, the ``n`` largest groups and the null key are salted by ``salt_by``. No other group
    can exceed ``1/n`` of the rows, and only the hashes of those ``n`` keys reach the driver.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    large_df = (groups if sizes is None else sizes).filter(col("size") > n_partitions)
    hot_keys = (
        large_df.orderBy(desc("size"))
        .limit(n_partitions)
        .select(xxhash64(on))
        .collect()
    )
    is_hot = isnull(on)
    if hot_keys:
        is_hot |= expr(
            f"xxhash64(`{on}`) IN ({', '.join(f'{row[0]}L' for row in hot_keys)})"
        )
    row_salt = when(is_hot, pmod(F.hash(salt_by), lit(n_partitions))).otherwise(0)
    all_salts = explode(sequence(lit(0), when(is_hot, n_partitions - 1).otherwise(0)))
    replicated = groups.drop("size").withColumn("_salt", all_salts)
    return (
        df.withColumn("_salt", row_salt)
        .join(replicated, [on, "_salt"], how)
        .drop("_salt")
    )


def group_size() -> Column:
    """Return the ``size`` aggregate that `skew_join` expects in its ``groups`` table."""
    return count("*").alias("size")


def filter_by_ids(
    df: DataFrame, ids: DataFrame, keep: bool, on: str = "doc_id"
) -> DataFrame:
    """Keep or drop rows whose ``on`` key is in ``ids``, a materialised table of one integer column.

    The ids are counted first. Up to `MAX_BROADCAST_IDS` are broadcast to avoid shuffling the text.
    """
    ids = ids.toDF("_listed_id")
    lookup_df = broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids.distinct()
    join_condition = df[on] == ids["_listed_id"]
    return df.join(lookup_df, join_condition, "left_semi" if keep else "left_anti")
