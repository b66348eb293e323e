"""Sparse and dense post encodings, and the column expressions that operate on them.

An *encoding* is either sparse (an ``array<int>`` of the sorted non-zero indices of a binary vector)
or dense (a floating-point array of every value). Posts have few tokens, so the sparse form is
about fifty times smaller to store and faster to score.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_repeat,
    arrow_udf,
    col,
    exp,
    from_json,
    isnotnull,
    lit,
    negative,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import IntegerType, StructType

from postlens.defaults import FEATURE_SIZE
from postlens.functions.planning import nested_literal

ENCODING = "encoding"


@dataclass(frozen=True)
class Classifier:
    """A logistic regression model and its training hyperparameters, if known."""

    intercept: float
    coefficients: tuple[float, ...]
    threshold: float = 0.5
    reg_param: float | None = None
    max_iter: int | None = None


def probability(margin: Column | str) -> Column:
    """Convert a margin to the probability of label 1 with the sigmoid function."""
    return 1 / (1 + exp(negative(margin)))


def prediction(positive_probability: Column, threshold: Column | float) -> Column:
    """Return 1 if the probability is strictly above the threshold, otherwise 0."""
    return (positive_probability > threshold).cast("int")


def is_valid_vector(values: Column | str, size: int = FEATURE_SIZE) -> Column:
    """Return true for an array of exactly ``size`` finite values, otherwise false or null."""
    infinity = float("inf")
    # NaN sorts above infinity. With no match, array_contains returns null if any element is null.
    return (
        (F.size(values) == size)
        & (array_max(values) < infinity)
        & ~array_contains(values, lit(-infinity).cast("float"))
    )


def feature_vector(encoded: DataFrame, size: int = FEATURE_SIZE) -> Column:
    """Convert the encoding to an MLlib vector, keeping sparse encodings sparse."""
    if not is_sparse_encoding(encoded):
        return when(isnotnull(ENCODING), array_to_vector(col(ENCODING)))
    # Parsing a sparse vector's stored fields is the only way to build one without a Python worker.
    fields = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        col(ENCODING).alias("indices"),
        array_repeat(lit(1), F.size(ENCODING)).alias("values"),
    )
    vector_json = to_json(struct(fields.alias("vector")))
    parsed = from_json(vector_json, StructType().add("vector", VectorUDT()))
    return when(isnotnull(ENCODING), parsed["vector"])


def margins(encoded: DataFrame, classifiers: Sequence[Classifier]) -> Column:
    """Return an array with one margin per classifier. A null encoding gives null margins.

    Terms are always summed in the same order, so identical encodings get identical margins.
    """
    if is_sparse_encoding(encoded):
        return array(*map(_sparse_margin, classifiers))
    return _dense_margins(classifiers)


def is_sparse_encoding(encoded: DataFrame) -> bool:
    """Return whether the encoding column holds sparse indices rather than dense values."""
    return encoded.schema[ENCODING].dataType.elementType == IntegerType()


def _sparse_margin(classifier: Classifier) -> Column:
    weights = nested_literal(list(classifier.coefficients), "array<double>")
    intercept = lit(float(classifier.intercept))
    return aggregate(ENCODING, intercept, lambda acc, index: acc + weights[index])


def _dense_margins(classifiers: Sequence[Classifier]) -> Column:
    """Compute dense margins in NumPy, since Spark evaluates array lambdas one element at a time."""
    weights = np.array(
        [classifier.coefficients for classifier in classifiers], dtype=np.float64
    )
    intercepts = np.array(
        [classifier.intercept for classifier in classifiers], dtype=np.float64
    )
    n_models, n_features = weights.shape
    block_size = 64

    @arrow_udf("array<double>")
    def dot_products(vectors: pa.Array) -> pa.Array:
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        valid_rows = np.flatnonzero(is_valid)
        values = (
            vectors.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(valid_rows), n_features)
        )
        result = np.zeros((len(vectors), n_models))
        for start in range(0, len(valid_rows), block_size):
            block = slice(start, start + block_size)
            result[valid_rows[block]] = (values[block, None, :] * weights).sum(
                axis=2
            ) + intercepts
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * n_models
        flat_margins = pa.array(result.ravel(), mask=np.repeat(~is_valid, n_models))
        return pa.ListArray.from_arrays(offsets, flat_margins)

    return dot_products(ENCODING)
