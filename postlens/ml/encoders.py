"""Encoders that convert posts to fixed-size feature vectors."""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    floor,
    isnotnull,
    least,
    lit,
    log2,
    octet_length,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, FloatType

from postlens.defaults import FEATURE_SIZE
from postlens.functions.hashing import token_positions
from postlens.functions.strings import is_blank, parse_count
from postlens.functions.unicode import casefold
from postlens.ml.encodings import ENCODING, feature_vector, is_valid_vector
from postlens.ml.transformer import Transformer, is_remote
from postlens.operators.normalization import Normalizer
from postlens.schemas import COUNT_COLUMNS

BatchFunction = Callable[[Sequence[str]], np.ndarray]

# Inference cost scales with text length, and even an empty post has special tokens to process.
_TASK_TEXT_BYTES, _FRAME_BYTES = 2 * 2**20, 8


class Encoder(ABC):
    """Encodes a column of posts as ``size`` features. ``name`` identifies it in saved models.

    Call `repartition_for_encoding` on the posts before using an encoder marked ``costly``.
    """

    name: str
    size: int
    costly = False

    @abstractmethod
    def encode(self, posts: DataFrame, text: str = "tweet_text") -> DataFrame:
        """Add the ``encoding`` column, which is null where there is nothing to encode."""


@dataclass(frozen=True)
class TokenEncoder(Encoder):
    """Binary bag-of-words encoder using feature hashing. Needs no weights, but ignores context."""

    uncased: bool = False
    size: int = FEATURE_SIZE

    @property
    def name(self) -> str:
        return "uncased" if self.uncased else "cased"

    def encode(self, posts: DataFrame, text: str = "tweet_text") -> DataFrame:
        return posts.withColumn(ENCODING, self.positions(text))

    def positions(self, text: str) -> Column:
        return token_positions(casefold(text) if self.uncased else text, self.size)


@dataclass(frozen=True)
class StoredVectors(Encoder):
    """Uses precomputed embeddings. Invalid or non-finite embeddings become null."""

    column: str = "features"
    size: int = FEATURE_SIZE
    name = "dense"

    def encode(self, posts: DataFrame, text: str = "tweet_text") -> DataFrame:
        is_valid = is_valid_vector(self.column, self.size)
        return posts.withColumn(ENCODING, when(is_valid, col(self.column)))


@dataclass(frozen=True)
class CustomEncoder(Encoder):
    """Wraps a function that maps a batch of texts to a matrix of shape ``(len(texts), size)``.

    ``load`` returns that function. It runs only once per Python worker, so it can be expensive.
    """

    name: str
    load: Callable[[], BatchFunction]
    size: int = FEATURE_SIZE
    batch_size: int = 1024

    def encode(self, posts: DataFrame, text: str = "tweet_text") -> DataFrame:
        load, size = self.load, self.size

        def make_predict_fn() -> Callable[[np.ndarray], np.ndarray]:
            embed_batch = load()

            def embed_and_validate(texts: np.ndarray) -> np.ndarray:
                vectors = np.asarray(embed_batch(texts.tolist()), dtype=np.float32)
                if vectors.shape != (len(texts), size):
                    raise ValueError(
                        f"expected {len(texts)} x {size} values, got {vectors.shape}"
                    )
                return vectors

            return embed_and_validate

        embed_udf = predict_batch_udf(
            make_predict_fn,
            return_type=ArrayType(FloatType()),
            batch_size=self.batch_size,
        )
        # Mark the UDF nondeterministic so Spark does not re-evaluate the model for a filter.
        vector = embed_udf.asNondeterministic()(coalesce(text, lit("")))
        return posts.withColumn(ENCODING, when(isnotnull(text), vector))


@dataclass(frozen=True)
class TransformerEncoder(Encoder):
    """Encodes text as a pretrained transformer's last hidden state at the first token.

    ``folder`` contains ``model.onnx`` and ``tokenizer.json``. A local path must exist on every
    executor; a folder in HDFS or an object store is distributed to them. ``uncased`` applies
    Turkish case folding first, which the tokenizers of uncased models do not do themselves.
    """

    folder: str
    uncased: bool = False
    size: int = FEATURE_SIZE
    max_tokens: int = 512
    name = "transformer"
    costly = True

    def encode(self, posts: DataFrame, text: str = "tweet_text") -> DataFrame:
        if is_remote(self.folder):
            posts.sparkSession.sparkContext.addFile(self.folder, recursive=True)
        load = partial(Transformer.from_folder, self.folder, self.max_tokens)
        encoder = CustomEncoder(self.name, load, self.size)
        prepared = posts.withColumn(
            "_input", casefold(text) if self.uncased else col(text)
        )
        return encoder.encode(prepared, "_input").drop("_input")


@dataclass(frozen=True)
class StoredTransformer(Encoder):
    """Like `TransformerEncoder`, but stores the contents of both files instead of a path.

    It is saved with the model, making the model self-contained. The tokenizer handles casing.
    """

    tokenizer: str = field(repr=False)
    network: bytes = field(repr=False)
    max_tokens: int = 512
    size: int = FEATURE_SIZE
    name = "stored_transformer"
    costly = True

    @classmethod
    def from_table(cls, models: DataFrame, uncased: bool) -> "StoredTransformer":
        """Load the ``cased`` or ``uncased`` row of ``encoder, tokenizer, network, max_tokens``."""
        name = "uncased" if uncased else "cased"
        row = models.filter(col("encoder") == name).first()
        if row is None:
            raise ValueError(f"the table has no transformer named {name!r}")
        return cls(row.tokenizer, bytes(row.network), row.max_tokens)

    def encode(self, posts: DataFrame, text: str = "tweet_text") -> DataFrame:
        load = partial(Transformer, self.tokenizer, self.network, self.max_tokens)
        return CustomEncoder(self.name, load, self.size).encode(posts, text)


@dataclass(frozen=True)
class NormalizingEncoder(Encoder):
    """Normalises the text before ``inner`` encodes it, so that variant spellings share features."""

    normalizer: Normalizer
    inner: Encoder = TokenEncoder()
    name = "normalized"

    @property
    def size(self) -> int:
        return self.inner.size

    @property
    def costly(self) -> bool:
        return self.inner.costly

    def encode(self, posts: DataFrame, text: str = "tweet_text") -> DataFrame:
        normalized = self.normalizer.apply(posts, text, "_normalized")
        return self.inner.encode(normalized, "_normalized").drop("_normalized")


@dataclass(frozen=True)
class ProfileEncoder(Encoder):
    """Encodes the post's tokens, then the author's description, follower and following counts.

    Counts are one-hot encoded in log-scale buckets, so a linear model can fit nonlinear effects.
    Missing and malformed counts share a separate bucket. Dates are deliberately excluded:
    the two sources format them differently, which would leak the label.
    """

    text_size: int = FEATURE_SIZE
    description_size: int = 256
    bands: int = 32
    name = "profile"

    @property
    def size(self) -> int:
        return (
            self.text_size + self.description_size + len(COUNT_COLUMNS) * self.bands + 1
        )

    def encode(self, posts: DataFrame, text: str = "tweet_text") -> DataFrame:
        description = coalesce("user_profile_description", lit(""))
        description_indices = transform(
            token_positions(description, self.description_size),
            lambda index: index + self.text_size,
        )
        bucket_offset = self.text_size + self.description_size
        count_indices = [
            bucket_offset + index * self.bands + self._band(name)
            for index, name in enumerate(COUNT_COLUMNS)
        ]
        blank_description_index = when(is_blank(description), self.size - 1)
        flag_indices = array_compact(array(*count_indices, blank_description_index))
        indices = concat(
            token_positions(text, self.text_size), description_indices, flag_indices
        )
        return posts.withColumn(ENCODING, indices)

    def _band(self, name: str) -> Column:
        count = parse_count(col(name).cast("string"))
        bucket = least(floor(log2(count + 1.0)) + 1, lit(self.bands - 1))
        return when(count >= 0, bucket).otherwise(0).cast("int")


def repartition_for_encoding(posts: DataFrame, text: str = "tweet_text") -> DataFrame:
    """Repartition posts to at most about 2 MB of text per task, with equal task counts per core.

    Spark sizes scan partitions for I/O, so inference tasks would get longer rather than more
    numerous as the table grows. This costs one extra scan of the text column.
    """
    n_bytes = coalesce(octet_length(text), lit(0)) + _FRAME_BYTES
    total_bytes = posts.agg(F.sum(n_bytes)).first()[0] or 0
    if total_bytes <= _TASK_TEXT_BYTES:
        return posts
    n_cores = posts.sparkSession.sparkContext.defaultParallelism
    return posts.repartition(
        n_cores * math.ceil(total_bytes / (n_cores * _TASK_TEXT_BYTES))
    )


def embed(posts: DataFrame, encoder: Encoder, text: str = "tweet_text") -> DataFrame:
    """Add a ``features`` column containing the encoded text as an MLlib vector."""
    encoded = encoder.encode(posts, text)
    return encoded.withColumn("features", feature_vector(encoded, encoder.size)).drop(
        ENCODING
    )
