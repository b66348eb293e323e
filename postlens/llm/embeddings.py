"""Column expressions for embedding vectors."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, forall, lit, transform


def is_finite(vector: Column | str) -> Column:
    """Return whether the vector is non-null and has no null, infinite or NaN elements."""
    # Spark orders NaN above infinity.
    all_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return coalesce(all_finite, lit(False))


def quantize_weights(vector: Column | str, scale: int) -> Column:
    """Multiply each element by ``scale`` and round down."""
    return transform(vector, lambda x: floor(x.cast("double") * scale))


def positions(vector: Column | str) -> Column:
    """Return the zero-based index of each element."""
    return transform(vector, lambda _, index: index)
