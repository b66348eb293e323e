"""Run an exported transformer inside a Python worker. Requires the ``transformer`` extra."""

import os
import sys
from collections.abc import Iterator, Sequence
from contextlib import suppress
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
from pyspark import SparkFiles, cloudpickle

from postlens.ml.first_tokens import HIDDEN_STATE_OUTPUT, trim

# Pickle this module by value so that workers do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TOKENS_PER_RUN = 4096
_PROBE_TOKENS = 16


def is_remote(folder: str) -> bool:
    """Return whether a folder must be downloaded before a worker can open its files."""
    return urlparse(folder).scheme not in ("", "file")


class Transformer:
    """Embeds each text in a batch as the last hidden state of its first token.

    A text longer than ``max_tokens`` is split into consecutive windows rather than truncated. Its
    embedding is the length-weighted mean of the window embeddings.
    """

    def __init__(self, tokenizer_json: str, network: bytes | str, max_tokens: int):
        """Takes the content of a ``tokenizer.json``, and that of a ``model.onnx`` or its path."""
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._window = max_tokens - self._tokenizer.num_special_tokens_to_add(False)
        shape = 3, min(max_tokens, _PROBE_TOKENS)
        probe_ids = np.random.default_rng(0).integers(
            self._tokenizer.get_vocab_size(False), size=shape
        )
        self._session = _create_trimmed_session(network, probe_ids)

    @classmethod
    def from_folder(cls, folder: str, max_tokens: int) -> "Transformer":
        path = urlparse(folder).path.rstrip("/")
        folder = SparkFiles.get(os.path.basename(path)) if is_remote(folder) else path
        with open(
            os.path.join(folder, "tokenizer.json"), encoding="utf-8"
        ) as tokenizer_file:
            return cls(
                tokenizer_file.read(), os.path.join(folder, "model.onnx"), max_tokens
            )

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        text_to_index = {text: index for index, text in enumerate(dict.fromkeys(texts))}
        windows_by_length: dict[int, list[tuple[int, list[int]]]] = {}
        for text, index in text_to_index.items():
            for token_ids in self._windows(text):
                windows_by_length.setdefault(len(token_ids), []).append(
                    (index, token_ids)
                )

        text_indices, lengths, states = [], [], []
        # Batch windows of equal length to avoid padding overhead.
        for length, windows in sorted(windows_by_length.items()):
            batch_size = max(_TOKENS_PER_RUN // length, 1)
            for start in range(0, len(windows), batch_size):
                batch_indices, token_ids = zip(*windows[start : start + batch_size])
                text_indices.extend(batch_indices)
                lengths.extend([length] * len(batch_indices))
                states.append(
                    _compute_first_token_states(
                        self._session, np.array(token_ids, dtype=np.int64)
                    )
                )

        weights = (
            np.array(lengths) / np.bincount(text_indices, weights=lengths)[text_indices]
        )
        embeddings = np.zeros((len(text_to_index), states[0].shape[1]))
        for text_index, state in zip(
            text_indices, np.concatenate(states) * weights[:, None]
        ):
            embeddings[text_index] += state
        return embeddings[[text_to_index[text] for text in texts]]

    def _windows(self, text: str) -> Iterator[list[int]]:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        encoding.truncate(self._window)
        with_special_tokens = self._tokenizer.post_process(encoding)
        for window in (with_special_tokens, *with_special_tokens.overflowing):
            yield window.ids


def _create_session(network: bytes | str):
    import onnxruntime

    # Use a single thread because Spark already runs one task per core.
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = options.inter_op_num_threads = 1
    return onnxruntime.InferenceSession(network, options)


def _create_trimmed_session(network: bytes | str, probe_ids: np.ndarray):
    """Create an inference session for the trimmed model.

    Fall back to the full model if trimming fails or changes the output for ``probe_ids``.
    """
    expected = _compute_first_token_states(_create_session(network), probe_ids)
    # ONNX Runtime errors have no base class more specific than Exception.
    with suppress(Exception):
        trimmed = _create_session(
            trim(Path(network).read_bytes() if isinstance(network, str) else network)
        )
        if np.allclose(
            _compute_first_token_states(trimmed, probe_ids), expected, atol=1e-6
        ):
            return trimmed
    return _create_session(network)


def _compute_first_token_states(session, token_ids: np.ndarray) -> np.ndarray:
    available_inputs = {
        "input_ids": token_ids,
        "attention_mask": np.ones_like(token_ids),
        "token_type_ids": np.zeros_like(token_ids),
    }
    inputs = {spec.name: available_inputs[spec.name] for spec in session.get_inputs()}
    return session.run([HIDDEN_STATE_OUTPUT], inputs)[0][:, 0, :].copy()
