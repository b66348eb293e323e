"""Tokenize and dictionary-encode batches of text, so later steps run once per distinct word."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postlens.llm.arrays import as_strings, hash_strings, lengths_to_offsets, utf8_bytes

_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
_NON_ASCII_PUNCTUATION_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens. Text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return the hash of each token in order of occurrence."""
        return hash_strings(self.vocabulary)[self.codes]

    def by_text(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Split an array of per-token values into one slice per text."""
        return (values[start:end] for start, end in pairwise(self.offsets.tolist()))


def tokenize_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace, preserving case and punctuation. Nulls produce no tokens."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    non_empty = codes != encoded.dictionary.index("").as_py()
    return TokenizedTexts(
        encoded.dictionary,
        codes[non_empty],
        lengths_to_offsets(non_empty)[tokens.offsets.to_numpy()],
    )


def tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    """Split into lowercase runs of letters, marks and numbers. Nulls produce no tokens."""
    texts = pc.replace_substring_regex(texts, _NON_ASCII_PUNCTUATION_PATTERN, " ")
    data, offsets = utf8_bytes(pc.utf8_lower(texts))
    normalized = np.frombuffer(
        data.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8
    )
    return tokenize_on_whitespace(as_strings(normalized, offsets))
