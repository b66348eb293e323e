"""A minimal ONNX model whose hidden state is the mean of the input token embeddings."""

from pathlib import Path

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers, processors

VOCABULARY = {
    token: index
    for index, token in enumerate(["[UNK]", "[CLS]", "[SEP]", "ak", "ılık"])
}
VECTORS = (
    np.random.default_rng(0).normal(size=(len(VOCABULARY), 768)).astype(np.float32)
)


def write(model_dir: Path) -> str:
    tokenizer = Tokenizer(models.WordLevel(VOCABULARY, "[UNK]"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.post_processor = processors.TemplateProcessing(
        "[CLS] $A [SEP]", special_tokens=[("[CLS]", 1), ("[SEP]", 2)]
    )
    tokenizer.enable_truncation(4)
    tokenizer.save(str(model_dir / "tokenizer.json"))

    # The integers are field numbers and type codes from the ONNX protobuf schema.
    axes_attr = _encode_message((1, "axes"), (8, 1), (20, 7))
    graph = _encode_message(
        (
            1,
            _encode_message(
                (1, "vectors"), (1, "input_ids"), (2, "tokens"), (4, "Gather")
            ),
        ),
        (
            1,
            _encode_message(
                (1, "tokens"),
                (2, "last_hidden_state"),
                (4, "ReduceMean"),
                (5, axes_attr),
            ),
        ),
        (2, "tiny"),
        (
            5,
            _encode_message(
                (1, len(VECTORS)),
                (1, 768),
                (2, 1),
                (8, "vectors"),
                (9, VECTORS.tobytes()),
            ),
        ),
        (
            11,
            _encode_message(
                (1, "input_ids"), (2, _encode_message((1, _encode_message((1, 7)))))
            ),
        ),
        (
            12,
            _encode_message(
                (1, "last_hidden_state"),
                (2, _encode_message((1, _encode_message((1, 1))))),
            ),
        ),
    )
    (model_dir / "model.onnx").write_bytes(
        _encode_message((1, 8), (7, graph), (8, _encode_message((2, 17))))
    )
    return str(model_dir)


def expected_hidden_state(*tokens: str) -> np.ndarray:
    """Return the model's expected hidden state for one window of tokens."""
    return VECTORS[[VOCABULARY[token] for token in ("[CLS]", *tokens, "[SEP]")]].mean(
        axis=0
    )


def _encode_message(*fields) -> bytes:
    def encode_field(field_number: int, value) -> bytes:
        if isinstance(value, int):
            return _encode_varint(8 * field_number) + _encode_varint(value)
        payload = value.encode() if isinstance(value, str) else value
        return (
            _encode_varint(8 * field_number + 2)
            + _encode_varint(len(payload))
            + payload
        )

    return b"".join(encode_field(*field) for field in fields)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + _encode_varint(value // 128)
    )
