"""Tests that ONNX graph trimming shrinks output without changing embeddings. Texts are synthetic."""

from pathlib import Path

import numpy as np
import onnxruntime
import pytest

from postlens.ml import transformer
from postlens.ml.first_tokens import trim
from tests import tiny_transformer
from tests.support import query_duckdb


@pytest.mark.parametrize("n_tokens", [1, 2, 45, 512])
def test_trimmed_model_returns_only_leading_hidden_states_unchanged(
    small_data, n_tokens
):
    token_ids = np.random.default_rng(1).integers(500, size=(3, n_tokens))
    inputs = {"input_ids": token_ids, "attention_mask": np.ones_like(token_ids)}
    for (model_bytes,) in query_duckdb(
        small_data, "SELECT network FROM encoder_models"
    ):
        (full_states,) = onnxruntime.InferenceSession(model_bytes).run(None, inputs)
        (trimmed_states,) = onnxruntime.InferenceSession(trim(model_bytes)).run(
            None, inputs
        )
        np.testing.assert_allclose(
            trimmed_states, full_states[:, :2], atol=1e-6, strict=True
        )


@pytest.mark.parametrize("fault", ["unreadable", "other states"])
def test_falls_back_to_full_model_when_trimmed_model_is_invalid(
    tmp_path, monkeypatch, fault
):
    model_dir = tiny_transformer.write(tmp_path)
    weights = tiny_transformer.VECTORS
    model_bytes = Path(model_dir, "model.onnx").read_bytes()
    # Simulate a faulty trim with a truncated model or altered weights.
    corrupt_models = {
        "unreadable": model_bytes[:99],
        "other states": model_bytes.replace(weights.tobytes(), (weights + 1).tobytes()),
    }
    monkeypatch.setattr(transformer, "trim", lambda _: corrupt_models[fault])
    (actual,) = transformer.Transformer.from_folder(model_dir, 512)(["ak ılık"])
    assert actual == pytest.approx(
        tiny_transformer.expected_hidden_state("ak", "ılık"), abs=1e-6
    )
