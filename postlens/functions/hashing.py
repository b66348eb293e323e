"""Hash functions for deterministic sampling and feature hashing."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    conv,
    lit,
    md5,
    shiftrightunsigned,
    sort_array,
    substring,
    transform,
    xxhash64,
)

from postlens.defaults import FEATURE_SIZE
from postlens.functions.strings import tokens


def seeded_hash(key: Column | str, salt: str, seed: int) -> Column:
    """Return a deterministic 64-bit hash of the key, unaffected by partitioning or task retries.

    Different salts give independent hashes, so sampling is uncorrelated with split assignment.
    Distinct integer keys never collide.
    """
    return xxhash64(lit(f"{salt}:{seed}"), key)


def is_sampled(key: Column | str, fraction: float, salt: str, seed: int) -> Column:
    """Return true for a deterministic pseudorandom ``fraction`` of keys."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share lies between 0 and 1, got {fraction}")
    return shiftrightunsigned(seeded_hash(key, salt, seed), 11) < int(fraction * 2**53)


def token_positions(text: Column | str, size: int = FEATURE_SIZE) -> Column:
    """Return the distinct feature indices of a text's tokens in ascending order.

    Each index is the first 32 bits of the token's MD5, modulo ``size``. MD5 is portable, so a
    saved model can also be applied outside Spark.
    """

    def hash_token(token: Column) -> Column:
        return (conv(substring(md5(token), 1, 8), 16, 10).cast("bigint") % size).cast(
            "int"
        )

    return sort_array(array_distinct(transform(tokens(text), hash_token)))
