"""A left join for skewed keys, such as words, where a few hot keys account for much of the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from postlens.workspace import materialize

MAX_BROADCAST_BYTES = 32 * 2**20
_MAX_HOT_KEYS = 2000


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    hot_keys: int = _MAX_HOT_KEYS,
) -> DataFrame:
    """Left join ``df`` to ``lookup``, which must have one row per join key.

    The lookup table is broadcast if its estimated size is within ``max_broadcast_bytes``. Otherwise
    only the entries for the ``hot_keys`` most frequent keys are broadcast, and the remaining rows
    use a sort-merge join. No remaining key accounts for more than ``1 / hot_keys`` of all rows. If
    the hot entries are also too large to broadcast, Spark's adaptive skew join splits their
    partitions instead. ``lookup`` is read more than once, so it should be materialised.
    """
    on = list(on)
    if _estimate_size_bytes(lookup) <= max_broadcast_bytes:
        return df.join(broadcast(lookup), on, "left")

    key_counts = df.groupBy(xxhash64(*on).alias("_hash")).agg(count("*").alias("_rows"))
    top_hashes = (
        key_counts.orderBy(desc("_rows"), "_hash").limit(hot_keys).select("_hash")
    )
    hot_hashes = broadcast(materialize(top_hashes))
    is_hot = xxhash64(*on) == col("_hash")
    hot_lookup = lookup.join(hot_hashes, is_hot, "left_semi")
    strategy = (
        "broadcast"
        if _estimate_size_bytes(hot_lookup) <= max_broadcast_bytes
        else "merge"
    )
    hot_rows = df.join(hot_hashes, is_hot, "left_semi").join(
        hot_lookup.hint(strategy), on, "left"
    )
    other_rows = df.join(hot_hashes, is_hot, "left_anti").join(
        lookup.hint("merge"), on, "left"
    )
    return hot_rows.unionByName(other_rows)


def _estimate_size_bytes(df: DataFrame) -> int:
    return df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
