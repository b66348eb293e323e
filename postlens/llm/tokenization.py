"""Batch tokenisation with a per-worker word cache.

Most words in a corpus are repeats. Texts are therefore split at boundaries that no token can span,
and only words missing from the worker's cache are sent to the tokenizer.
"""

import functools
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from postlens.llm import arrays

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_CACHE_BYTES = 80 * 2**20
# Possible UTF-8 lead bytes of control characters and Unicode whitespace.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_WORD_TERMINATORS = ".,;:!?\n"
_PROBE_TEXT = "It's  a test,\n of the 12 345 ways.\nIn which\tone\n\ncan 'cut' É . "


def tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file in the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Send a local ``tokenizer.json`` to the executors, which need not have the file."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def load_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer that a ``tokenizer.json`` defines, without truncation and padding."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordwiseEncoder:
    """Produces the same ids as ``tokenizer``, calling ``encode_words`` only on cache misses.

    Text is split before the space preceding a word, between a word and punctuation or a newline,
    and after a single newline. Tokenizers that pre-tokenise with a word pattern start a new token
    at all of these boundaries; a tokenizer that fails this check on a probe text is rejected.
    """

    def __init__(
        self, tokenizer: Tokenizer, encode_words: Callable[[list[str]], pa.Array]
    ):
        self._encode_words = encode_words
        self._cache = pa.table(
            {
                "word": pa.array([], pa.large_string()),
                "ids": pa.array([], pa.list_(pa.int32())),
            }
        )
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        # Whitespace tokenisation depends on the text that follows, so keep the two together.
        self._starts_word = np.ones(256, bool)
        self._starts_word[
            _WHITESPACE_LEAD_BYTES + [t.encode()[0] for t in added_tokens]
        ] = False
        expected = tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        delimiter_conflicts = set(" " + _WORD_TERMINATORS) & set("".join(added_tokens))
        if delimiter_conflicts or self.encode(pa.array([_PROBE_TEXT])).to_pylist() != [
            expected
        ]:
            raise ValueError("the tokenizer has tokens that span several words")

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of 32-bit token ids for each text. Nulls are treated as empty strings."""
        content, text_offsets = arrays.utf8_bytes(texts)
        is_split = self._cuts(content)
        is_split[text_offsets] = True
        splits = np.flatnonzero(is_split)
        words = arrays.as_strings(content, splits).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return arrays.as_lists(
            ids.values, ids.offsets.to_numpy()[splits.searchsorted(text_offsets)]
        )

    def _cuts(self, content: np.ndarray) -> np.ndarray:
        """Return a mask of split points, with one entry before each byte and one after the last."""
        is_split = np.zeros(len(content) + 1, bool)
        spaces = np.flatnonzero(content[:-1] == ord(" "))
        is_split[spaces] = self._starts_word[content[spaces + 1]]
        terminators = np.frombuffer(_WORD_TERMINATORS.encode(), np.uint8)
        ends = np.flatnonzero(np.isin(content[1:-1], terminators, kind="sort")) + 1
        prev_bytes = content[ends - 1]
        next_bytes = content[ends + 1]
        is_split[ends[(prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))]] = True
        is_isolated = (
            (prev_bytes > ord(" "))
            & (prev_bytes < 0x80)
            & self._starts_word[next_bytes]
        )
        is_split[ends[is_isolated & (content[ends] == ord("\n"))] + 1] = True
        return is_split

    def _look_up(self, words: pa.Array) -> pa.Array:
        word_indices = pc.index_in(self._cache["word"], words)
        cached_ids = self._cache["ids"].filter(word_indices.is_valid())
        hit_indices = word_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = self._encode_words(new_words.to_numpy(zero_copy_only=False).tolist())
        new_entries = pa.table({"word": new_words, "ids": new_ids})
        is_full = self._cache.nbytes > _CACHE_BYTES
        self._cache = (
            new_entries if is_full else pa.concat_tables([self._cache, new_entries])
        )
        order = np.argsort(np.concatenate([hit_indices, miss_indices]))
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(order)


@functools.lru_cache(maxsize=1)
def library_encoder(definition: str) -> WordwiseEncoder:
    """Return the worker's cached encoder, backed by the ``tokenizers`` library."""
    tokenizer = load_tokenizer(definition)

    def encode_words(words: list[str], batch_size: int = 2048) -> pa.Array:
        chunks = []
        for start in range(0, len(words) + 1, batch_size):
            batch = words[start : start + batch_size]
            encodings = tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
            )
        return pa.concat_arrays(chunks)

    return WordwiseEncoder(tokenizer, encode_words)
