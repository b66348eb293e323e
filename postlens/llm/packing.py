"""Packs documents into training sequences, with similar documents next to each other."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    greatest,
    inline,
    least,
    monotonically_increasing_id,
    sequence,
    struct,
    substring,
    transform,
)

from postlens.llm import arrays
from postlens.llm.hilbert import hilbert_keys
from postlens.llm.runtime import map_batches, sanitize_utf8
from postlens.llm.tokenization import library_encoder, broadcast_tokenizer
from postlens.operators.ordering import with_running_totals
from postlens.workspace import store

SEQUENCE_TOKENS = 2048

_ID_TYPE = np.dtype("<u4")
_HASHED_WIDTH = 2048
# A logistic function with this slope approximates the standard normal CDF to within 0.01.
_NORMAL_SLOPE = 1.702


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
    dimensions: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Concatenate documents in Hilbert curve order and split the token stream into sequences.

    Each document is tokenised in full and terminated with ``eos_id``. Its hashed token counts are
    projected to ``dimensions`` dimensions, and documents are sorted by their Hilbert key in that
    space, then by id. Every sequence except the last is full, regardless of input partitioning.

    Returns one row per piece, the part of a document that falls within a single sequence:

    - ``doc_id``, ``doc_tokens`` and ``curve_key`` describe the document;
    - ``start`` and ``length`` give the piece's token range within the document;
    - ``sequence_id`` and ``offset`` give its position in the output, both zero-based;
    - ``token_bytes`` holds the token ids as little-endian unsigned 32-bit integers.

    Null or empty text yields only the EOS token. Rows with null or duplicate ids are packed as
    usual, and other columns are ignored. Texts are tokenised once, and tokens are shuffled once.
    """
    definition = broadcast_tokenizer(documents.sparkSession, tokenizer_file)

    def tokenize(batch: pa.RecordBatch) -> dict:
        ids, offsets = arrays.flatten(
            library_encoder(definition.value).encode(batch["text"])
        )
        ids = np.insert(ids, offsets[1:], eos_id).astype(_ID_TYPE)
        offsets += np.arange(len(offsets))
        tokens_per_doc = [ids[start:end] for start, end in pairwise(offsets.tolist())]
        return {
            "doc_id": batch["doc_id"],
            "curve_key": compute_curve_keys(tokens_per_doc, dimensions, seed),
            "doc_tokens": np.diff(offsets),
            "token_bytes": pa.array(
                [tokens.tobytes() for tokens in tokens_per_doc], pa.binary()
            ),
        }

    texts = documents.select(col("doc_id").cast("long"), sanitize_utf8("text"))
    schema = "doc_id long, curve_key long, doc_tokens long, token_bytes binary"
    tokenized = map_batches(texts, tokenize, schema)
    # Add a unique tiebreaker so rows with the same key and id can be split across partitions.
    numbered = tokenized.withColumn("row", monotonically_increasing_id())
    sort_cols = ["curve_key", "doc_id", "row"]
    with_totals = with_running_totals(
        store(numbered, "tokens"), [], sort_cols, ["doc_tokens"]
    )
    return _split_at_sequence_boundaries(with_totals, sequence_tokens)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return ``sequence_id``, ``n_tokens`` and full-length padded ``input_ids`` per sequence."""

    def unpack(batch: pa.RecordBatch) -> dict:
        input_ids = np.full((batch.num_rows, sequence_tokens), pad_id, np.int32)
        for row, sequence_pieces in zip(input_ids, batch["pieces"].to_pylist()):
            for piece in sequence_pieces:
                ids = np.frombuffer(piece["token_bytes"], _ID_TYPE)
                row[piece["offset"] : piece["offset"] + len(ids)] = ids
        passthrough_cols = {name: batch[name] for name in ("sequence_id", "n_tokens")}
        return passthrough_cols | {"input_ids": arrays.matrix_rows(input_ids)}

    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        collect_list(struct("offset", "token_bytes")).alias("pieces"),
    )
    return map_batches(
        sequences, unpack, "sequence_id long, n_tokens long, input_ids array<int>"
    )


def compute_curve_keys(
    documents: list[np.ndarray], dimensions: int, seed: int
) -> np.ndarray:
    """Compute the Hilbert key of each non-empty array of token ids.

    The square roots of the relative token frequencies form a unit vector, whose random projections
    are standard normal. The grid can thus be fixed up front, and a key depends on one document only.
    """
    projection = np.random.default_rng(seed).normal(size=(dimensions, _HASHED_WIDTH))
    points = np.zeros((len(documents), dimensions))
    for point, ids in zip(points, documents):
        frequencies = np.bincount(ids % _HASHED_WIDTH, minlength=_HASHED_WIDTH) / len(
            ids
        )
        point[:] = np.einsum("ij,j->i", projection, np.sqrt(frequencies))
    bits = min(63 // dimensions, 20)
    cells = (arrays.sigmoid(_NORMAL_SLOPE * points) * (2**bits - 1)).astype(np.int64)
    return hilbert_keys(cells, bits)


def _split_at_sequence_boundaries(df: DataFrame, sequence_tokens: int) -> DataFrame:
    doc_end = col("doc_tokens_running")
    doc_start = doc_end - col("doc_tokens")
    first_id = expr(f"(doc_tokens_running - doc_tokens) div {sequence_tokens}")
    last_id = expr(f"(doc_tokens_running - 1) div {sequence_tokens}")
    itemsize = _ID_TYPE.itemsize

    def build_piece(tokens: Column, sequence_id: Column) -> Column:
        sequence_start = sequence_id * sequence_tokens
        piece_start = greatest(doc_start, sequence_start)
        start = piece_start - doc_start
        length = least(doc_end, sequence_start + sequence_tokens) - piece_start
        return struct(
            start.alias("start"),
            length.alias("length"),
            sequence_id.alias("sequence_id"),
            (piece_start - sequence_start).alias("offset"),
            substring(tokens, start * itemsize + 1, length * itemsize).alias(
                "token_bytes"
            ),
        )

    def split_tokens(tokens: Column) -> Column:
        return transform(sequence(first_id, last_id), lambda i: build_piece(tokens, i))

    # Spark copies a binary column on every reference, but a lambda argument only once.
    pieces = transform(array("token_bytes"), split_tokens)[0]
    return df.select("doc_id", "doc_tokens", "curve_key", inline(pieces))
