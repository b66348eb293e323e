"""Word vectors by random indexing (Kanerva, Kristoferson and Holst, 2000).

Every word has a fixed sparse index vector with a few +1 and -1 entries. Its context vector is the
sum of its neighbours' index vectors over the whole corpus, with left and right neighbours in
separate halves. The sums are non-iterative and order-independent, so one scan is enough.

Each word has two views: its spelling and its word shape. The shape lets a rare word share context
statistics with similarly formed words. Both views are hashed into a fixed-size table.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm import arrays
from postlens.llm.runtime import prepare_workers, release_memory_after, sanitize_utf8
from postlens.llm.words import TokenizedTexts, tokenize_on_whitespace

_VIEWS = 2
_NONZEROS_PER_SIDE = 2


@dataclass(frozen=True)
class WordVectors:
    """Lookup table of unit vectors: hashed spellings in the first half, shapes in the second."""

    table: np.ndarray

    @property
    def pooled_size(self) -> int:
        return _VIEWS * (self.table.shape[1] + 2)

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Pool word vectors into one row per text. Texts without words get a row of zeros.

        For each view, the row holds the mean vector, its L2 norm, and the mean cosine similarity
        of adjacent words. The last two are higher for repetitive text.
        """
        tokens = tokenize_on_whitespace(texts)
        pooled = np.zeros((len(texts), _VIEWS, self.table.shape[1] + 2), np.float32)
        for view, slots in enumerate(
            _iter_slot_indices(tokens, len(self.table) // _VIEWS)
        ):
            for row, text_slots in zip(pooled[:, view], tokens.by_text(slots)):
                row[:-2], row[-1] = self._sums(text_slots)
        pooled /= np.maximum(np.diff(tokens.offsets), 1)[:, None, None]
        pooled[:, :, -2] = np.linalg.norm(pooled[:, :, :-2], axis=2)
        return pooled.reshape(len(texts), self.pooled_size)

    def _sums(
        self, slots: np.ndarray, chunk_size: int = 4096
    ) -> tuple[np.ndarray | float, float]:
        """Return the sum of the word vectors and the sum of adjacent-word cosine similarities."""
        vector_sum = cosine_sum = 0.0
        for start in range(0, len(slots), chunk_size):
            vectors = self.table.take(slots[start : start + chunk_size + 1], axis=0)
            vector_sum += np.einsum("ij->j", vectors[:chunk_size])
            cosine_sum += np.einsum("ij,ij->", vectors[1:], vectors[:-1])
        return vector_sum, cosine_sum


def learn_word_vectors(
    documents: DataFrame, dimensions: int = 32, slots: int = 2**15, seed: int = 0
) -> WordVectors:
    """Learn word vectors by summing each word's contexts across ``documents``.

    Each task pre-aggregates its partition, so its shuffle output and the result have at most
    ``slots`` rows per view at any corpus size. The integer sums do not depend on partitioning.
    """
    prepare_workers(documents.sparkSession)
    dim_cols = [f"d{dimension}" for dimension in range(dimensions)]

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        positions, signs = _build_index_vectors(slots, dimensions, seed)
        sums = np.zeros((_VIEWS * slots, dimensions), np.int64)
        for batch in release_memory_after(batches):
            _add_contexts(sums, tokenize_on_whitespace(batch["text"]), positions, signs)
        nonzero_slots = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [nonzero_slots, *sums[nonzero_slots].T], ["slot", *dim_cols]
        )

    schema = ", ".join(f"{name} long" for name in ["slot", *dim_cols])
    partial_sums = documents.select(sanitize_utf8("text")).mapInArrow(
        sum_contexts, schema
    )
    totals = (
        partial_sums.groupBy("slot")
        .agg(*[F.sum(name).alias(name) for name in dim_cols])
        .toArrow()
    )
    table = np.zeros((_VIEWS * slots, dimensions))
    table[totals["slot"].to_numpy()] = np.column_stack(
        [totals[name].to_numpy() for name in dim_cols]
    )
    table /= np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)
    return WordVectors(table.astype(np.float32))


def _build_index_vectors(
    n_slots: int, dimensions: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and signs of the non-zero entries, indexed by (side, entry, slot)."""
    rng = np.random.default_rng(seed)
    shape = (2, _NONZEROS_PER_SIDE, _VIEWS * n_slots)
    segment_size = dimensions // (2 * _NONZEROS_PER_SIDE)
    segment_starts = segment_size * np.arange(2 * _NONZEROS_PER_SIDE).reshape(2, -1, 1)
    return segment_starts + rng.integers(segment_size, size=shape), rng.choice(
        [-1, 1], shape
    )


def _add_contexts(
    sums: np.ndarray, tokens: TokenizedTexts, positions: np.ndarray, signs: np.ndarray
) -> None:
    same_text = np.diff(arrays.offsets_to_parent_indices(tokens.offsets)) == 0
    for slots in _iter_slot_indices(tokens, len(sums) // _VIEWS):
        left = slots[:-1][same_text]
        right = slots[1:][same_text]
        for side, (word, neighbour) in enumerate([(right, left), (left, right)]):
            row_starts = word * sums.shape[1]
            for position, sign in zip(positions[side], signs[side]):
                np.add.at(
                    sums.ravel(), row_starts + position[neighbour], sign[neighbour]
                )


def _iter_slot_indices(tokens: TokenizedTexts, n_slots: int) -> Iterator[np.ndarray]:
    """Yield the table row indices of all tokens, first for spellings and then for shapes."""
    for view, hash_fn in enumerate([arrays.hash_strings, _hash_shapes]):
        yield (
            (hash_fn(tokens.vocabulary) % n_slots).astype(np.int64) + view * n_slots
        )[tokens.codes]


def _classify_byte(byte: int) -> int:
    """Return a bit flag for lowercase or non-ASCII, uppercase, digit, ``.,;:``, ``!?`` or other."""
    character = chr(byte)
    matches = [
        byte > 127 or character.islower(),
        character.isupper(),
        character.isdigit(),
    ]
    return 1 << [*matches, character in ".,;:", character in "!?", True].index(True)


_BYTE_CLASSES = np.array([_classify_byte(byte) for byte in range(256)], np.uint8)


def _hash_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Hash each word's shape: its first and last character classes and all classes it contains."""
    data, offsets = arrays.utf8_bytes(vocabulary)
    classes = np.append(_BYTE_CLASSES[data], np.uint8(0))
    first = classes[offsets[:-1]]
    last = classes[offsets[1:] - 1]
    class_mask = np.bitwise_or.reduceat(classes, offsets[:-1])
    return arrays.mix64((first.astype(np.uint64) * 256 + class_mask) * 256 + last)
