"""Byte-pair encoding and decoding of whole documents, matching the tokenizers library's output.

The library is used only for normalisation and pre-tokenisation. Merges use a pair occurrence index
over a partition's distinct words, processed in bounded chunks. Decoding uses a lookup table.
"""

import functools
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from postlens.llm import arrays
from postlens.llm.pair_index import MergeTable, PairIndex
from postlens.llm.runtime import (
    coalesce_batches,
    prepare_workers,
    release_memory_after,
    sanitize_utf8,
)
from postlens.llm.tokenization import (
    WordwiseEncoder,
    load_tokenizer,
    broadcast_tokenizer,
)

_CHUNK_BYTES = 6 * 2**20

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to U+0100 onwards.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _VISIBLE_BYTES} | {
    chr(0x100 + n): byte
    for n, byte in enumerate(sorted({*range(256)} - {*_VISIBLE_BYTES}))
}


def encode_documents(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenise each row's full text and return ``doc_id`` and ``token_ids``, without a shuffle.

    ``tokenizer_file`` is the ``tokenizer.json`` of a byte-level BPE, with or without an end-of-word
    suffix. No special tokens are added, but those present in the text are recognised. Null or empty
    text yields no tokens. Null and duplicate ids pass through, and other columns are ignored.
    """
    prepare_workers(documents.sparkSession)
    definition = broadcast_tokenizer(documents.sparkSession, tokenizer_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(release_memory_after(batches), _CHUNK_BYTES):
            token_ids = index_encoder(definition.value).encode(chunk["text"])
            yield pa.record_batch({"doc_id": chunk["doc_id"], "token_ids": token_ids})

    texts_df = documents.select(col("doc_id").cast("long"), sanitize_utf8("text"))
    return texts_df.mapInArrow(encode, "doc_id long, token_ids array<int>")


def decode_documents(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode ``token_ids``, including special tokens, and add or replace the ``decoded`` column.

    A null or empty list decodes to an empty string. Null and unknown ids are skipped.
    """
    prepare_workers(encoded_df.sparkSession)
    definition = broadcast_tokenizer(encoded_df.sparkSession, tokenizer_file)

    def decode(token_ids: pa.Array) -> pa.Array:
        return table_decoder(definition.value).decode(token_ids)

    return encoded_df.withColumn("decoded", arrow_udf(decode, "string")("token_ids"))


class _BpeWordEncoder:
    """Encodes a list of words using a single `PairIndex` over their distinct pre-tokens."""

    def __init__(self, config: dict, normalizer, pre_tokenizer):
        model = config["model"]
        _validate_tokenizer_settings(config)
        self._normalize = normalizer.normalize_str if normalizer else str
        self._split = pre_tokenizer.pre_tokenize_str
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        vocab = model["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._table = MergeTable([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs])
        self._inner_ids, self._final_ids = np.zeros(
            (2, ord(max(_CHAR_TO_BYTE)) + 1), np.int32
        )
        for char in _CHAR_TO_BYTE:
            self._inner_ids[ord(char)] = vocab[char]
            self._final_ids[ord(char)] = vocab[
                char + (model["end_of_word_suffix"] or "")
            ]

    def __call__(self, words: list[str]) -> pa.Array:
        """Return each word's token ids. Added tokens are indexed before regular pre-tokens."""
        added_indices = {token: index for index, token in enumerate(self._added)}
        pretokens: dict[str, int] = {}
        indices, word_offsets = [], [0]
        for word in words:
            for part in self._around_added.split(word):
                if part in added_indices:
                    indices.append(added_indices[part])
                    continue
                for pretoken, _ in self._split(self._normalize(part)):
                    indices.append(
                        pretokens.setdefault(
                            pretoken, len(added_indices) + len(pretokens)
                        )
                    )
            word_offsets.append(len(indices))

        merged_ids = self._merge(list(pretokens))
        added_ids = pa.array(
            [[token_id] for token_id in self._added.values()], merged_ids.type
        )
        id_lookup = pa.concat_arrays([added_ids, merged_ids])
        ids = id_lookup.take(np.array(indices, np.int64))
        return arrays.as_lists(ids.values, ids.offsets.to_numpy()[word_offsets])

    def _merge(self, pretokens: list[str]) -> pa.Array:
        code_points = np.frombuffer("".join(pretokens).encode("utf-16-le"), "<u2")
        offsets = arrays.lengths_to_offsets(
            np.fromiter(map(len, pretokens), np.int64, len(pretokens))
        )
        symbols = self._inner_ids[code_points]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._final_ids[code_points[last_indices]]
        return arrays.as_lists(*PairIndex(self._table, symbols, offsets).merge_all())


class TableDecoder:
    """Concatenates token bytes, or joins tokens with spaces if the tokenizer has no decoder."""

    def __init__(self, config: dict):
        decoder_type = (config["decoder"] or {}).get("type")
        if decoder_type not in (None, "ByteLevel"):
            raise ValueError(f"the decoder {decoder_type} is not supported")
        self._separator = pa.scalar(b"" if decoder_type else b" ")
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        id_to_bytes = [None] * (max(id_to_token) + 2)
        for token_id, token in id_to_token.items():
            is_byte_level = decoder_type and all(
                char in _CHAR_TO_BYTE for char in token
            )
            id_to_bytes[token_id] = (
                bytes(map(_CHAR_TO_BYTE.get, token))
                if is_byte_level
                else token.encode()
            )
        self._spellings = pa.array(id_to_bytes, pa.binary())

    def decode(self, token_ids: pa.Array) -> pa.Array:
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        offsets = arrays.lengths_to_offsets(
            token_ids.value_lengths().fill_null(0).to_numpy()
        )
        unknown_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        if tokens.null_count:
            offsets = arrays.lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        joined = pc.binary_join(
            arrays.as_lists(tokens.drop_null(), offsets), self._separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


@functools.lru_cache(maxsize=1)
def index_encoder(definition: str) -> WordwiseEncoder:
    """The worker's encoder for the content of a ``tokenizer.json``."""
    tokenizer = load_tokenizer(definition)
    encoder = _BpeWordEncoder(
        json.loads(definition), tokenizer.normalizer, tokenizer.pre_tokenizer
    )
    return WordwiseEncoder(tokenizer, encoder)


@functools.lru_cache(maxsize=1)
def table_decoder(definition: str) -> TableDecoder:
    """The worker's decoder for the content of a ``tokenizer.json``."""
    return TableDecoder(json.loads(definition))


def _validate_tokenizer_settings(config: dict) -> None:
    model = config["model"]
    if model["type"] != "BPE" or '"ByteLevel"' not in json.dumps(
        config["pre_tokenizer"]
    ):
        raise ValueError("only byte-level BPE tokenizers are supported")
    options = [
        (model, name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    flags = ["single_word", "lstrip", "rstrip"] + ["normalized"] * bool(
        config["normalizer"]
    )
    options += [(token, name) for token in config["added_tokens"] for name in flags]
    if unsupported := sorted({name for section, name in options if section.get(name)}):
        raise ValueError(
            f"tokenizer options are not supported: {', '.join(unsupported)}"
        )
