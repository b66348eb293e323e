"""Tests for byte-pair encoding and sequence packing, checked against the tokenizers library."""

import json
import struct
import zlib
from collections import defaultdict
from hashlib import sha256
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from postlens.llm import bpe, packing, queries, tokenization
from postlens.llm.hilbert import hilbert_keys
from postlens.llm.pair_index import MergeTable, PairIndex
from postlens.llm.tokenization import tokenizer_path
from tests.llm.samples import make_documents_df, edge_case_rows, prose
from tests.support import query_duckdb, sort_nulls_first, rows

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\u00a0",
    "\u2003",
    "'s",
    "'",
    "a",
    "The",
    "1",
    "<|endoftext|>",
    "<",
]
FRAGMENTS += [".", ",", "!?", "a.\nB"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=12).map(
    "".join
)


@pytest.fixture(
    scope="module", params=[queries.WORD_TOKENIZER, queries.PACKING_TOKENIZER]
)
def path(request) -> str:
    return tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def definition(path) -> str:
    return Path(path).read_text()


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TEXTS, min_size=1, max_size=6))
def test_encoders_match_reference_tokenizer(library, definition, texts):
    expected = [encode_token_ids(library, text) for text in texts]
    assert bpe.index_encoder(definition).encode(pa.array(texts)).to_pylist() == expected
    assert (
        tokenization.library_encoder(definition).encode(pa.array(texts)).to_pylist()
        == expected
    )


@settings(deadline=None)
@given(ids=st.lists(st.integers(0, 300) | st.integers(49_000, 51_000), max_size=9))
def test_decoder_matches_reference_tokenizer(library, definition, ids):
    decoded = bpe.table_decoder(definition).decode(
        pa.array([ids, None], pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False), ""]


def test_full_cache_does_not_change_token_ids(library, definition, monkeypatch):
    monkeypatch.setattr(tokenization, "_CACHE_BYTES", 3000)
    for text in map(prose, range(6)):
        encoded = bpe.index_encoder(definition).encode(pa.array([text]))
        assert encoded.to_pylist() == [encode_token_ids(library, text)]


def test_encodes_and_decodes_edge_case_documents(spark, path, library):
    df = make_documents_df(spark, edge_case_rows())
    encoded_rows = [
        (doc_id, encode_token_ids(library, text)) for doc_id, text in edge_case_rows()
    ]
    expected = [
        (*row, library.decode(row[1], skip_special_tokens=False))
        for row in encoded_rows
    ]
    assert rows(
        bpe.decode_documents(bpe.encode_documents(df, path), path)
    ) == sort_nulls_first(expected)
    assert (
        rows(bpe.decode_documents(bpe.encode_documents(df.limit(0), path), path)) == []
    )


def test_repeated_symbols_merge_left_to_right_within_word_boundaries():
    merge_table = MergeTable([(0, 0, 2), (2, 0, 3), (0, 1, 4)])
    tokens, offsets = PairIndex(
        merge_table, np.array([0] * 6 + [1]), np.array([0, 5, 5, 7])
    ).merge_all()
    assert (tokens.tolist(), offsets.tolist()) == ([2, 3, 4], [0, 2, 2, 3])


def test_rejects_unsupported_tokenizer_definitions(definition):
    with pytest.raises(ValueError, match="before any merge uses it"):
        MergeTable([(2, 0, 3), (0, 1, 2)])
    dropout_config = json.loads(definition)
    dropout_config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        bpe.index_encoder(json.dumps(dropout_config))


def test_round_trip_digests_match_reference_tokenizer(spark, small_data):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.WORD_TOKENIZER))
    expected = []
    for doc_id, text in query_duckdb(small_data, "SELECT doc_id, text FROM documents"):
        ids = encode_token_ids(tokenizer, text)
        hash_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert rows(queries.bpe_round_trip(spark, small_data)) == sort_nulls_first(expected)


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 5), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_packing_keeps_all_tokens_of_edge_case_documents_in_hilbert_order(spark):
    tokenizer_file = tokenizer_path(queries.PACKING_TOKENIZER)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    texts = dict(edge_case_rows())
    pieces_df = packing.pack_documents(
        make_documents_df(spark, edge_case_rows()),
        tokenizer_file,
        1,
        sequence_tokens=64,
    )
    first_pieces = (
        pieces_df.filter("start = 0").orderBy("sequence_id", "offset").collect()
    )
    sort_keys = [(piece.curve_key, piece.doc_id) for piece in first_pieces]
    assert len(sort_keys) == len(edge_case_rows()) and sort_keys == sort_nulls_first(
        sort_keys
    )

    tokens = [
        token
        for _, doc_id in sort_keys
        for token in [*encode_token_ids(tokenizer, texts[doc_id]), 1]
    ]
    sequences = sorted(
        packing.assemble_sequences(pieces_df, -1, sequence_tokens=64).collect()
    )
    padded = tokens + [-1] * (-len(tokens) % 64)
    assert [token for row in sequences for token in row.input_ids] == padded
    assert sum(row.n_tokens for row in sequences) == len(tokens)
    assert (
        rows(packing.pack_documents(make_documents_df(spark, []), tokenizer_file, 1))
        == []
    )


def test_similar_documents_are_packed_together_regardless_of_partitioning(spark):
    topics = ["the cat sat on the mat ", "prix du pain en hausse ", "1 + 2 = 3; "]
    df = make_documents_df(
        spark, ((n, topics[n % 3] * 30 + prose(n, 5)) for n in range(300))
    )
    pieces_df = queries.training_pieces(df)
    first_pieces = (
        pieces_df.filter("start = 0").orderBy("sequence_id", "offset").collect()
    )
    assert sum(a.doc_id % 3 != b.doc_id % 3 for a, b in pairwise(first_pieces)) < 30
    assert rows(queries.training_pieces(df.repartition(3))) == rows(pieces_df)


def test_identical_rows_do_not_cause_partition_skew(spark):
    pieces_df = queries.training_pieces(make_documents_df(spark, [(None, None)] * 4000))
    pieces = pieces_df.select(
        "sequence_id", "offset", spark_partition_id().alias("task")
    ).collect()
    assert sorted(piece[:2] for piece in pieces) == [
        divmod(n, 2048) for n in range(4000)
    ]
    assert np.bincount([piece.task for piece in pieces]).max() < 1000


def test_packed_pieces_cover_documents_and_sequences_without_gaps_or_overlaps(
    spark, small_data
):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.PACKING_TOKENIZER))
    texts = query_duckdb(small_data, "SELECT doc_id, text FROM documents")
    tokens_by_doc = {
        doc_id: [*encode_token_ids(tokenizer, text), 1] for doc_id, text in texts
    }
    position, packed_counts = 0, defaultdict(int)
    pieces_df = queries.packed_pieces(spark, small_data)
    for piece in pieces_df.orderBy("sequence_id", "offset").collect():
        assert (piece.sequence_id, piece.offset) == divmod(position, 2048)
        assert 0 < piece.length <= 2048 - piece.offset
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        piece_tokens = tokens_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(
            struct.pack(f"<{piece.length}I", *piece_tokens)
        )
        position += piece.length
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
