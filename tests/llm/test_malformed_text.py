"""Tests for invalid UTF-8 strings, as found in web crawls. The malformed inputs are synthetic."""

import pytest
from pyspark.sql.functions import to_json

from postlens.llm import bpe, licenses, quality, toxicity
from postlens.llm.near_dedup import near_duplicate_groups
from postlens.llm.queries import WORD_TOKENIZER, training_pieces
from postlens.llm.tokenization import tokenizer_path
from postlens.llm.url_filter import BLOCK, classify_pages
from postlens.llm.web_archive import archive_pages, read_warc
from tests.llm.samples import prose
from tests.support import rows

# Covers Latin-1 text, a truncated multibyte sequence and invalid start bytes.
MALFORMED_TEXTS = [
    b"caf\xe9 all rights reserved",
    prose(1).encode() + b"\xe2\x82",
    b"\xff\xfe",
    b"sound",
]


def toxicity_of(table):
    labels_df = table.selectExpr("doc_id", "doc_id % 2 AS toxic")
    return toxicity.score_toxicity(table, toxicity.train_chain(table, labels_df))


def quality_of(table):
    labels_df = table.selectExpr("doc_id", "doc_id % 2 AS quality")
    return quality.score_quality(
        table, quality.train_quality_model(table, labels_df, steps=10)
    )


def tokens_of(table):
    encoded_df = bpe.encode_documents(table, tokenizer_path(WORD_TOKENIZER))
    return encoded_df.select("doc_id", to_json("token_ids"))


def notices_of(table):
    return licenses.scan_licenses(table).select("doc_id", "n_words", to_json("matches"))


@pytest.mark.parametrize(
    "apply",
    [
        toxicity_of,
        quality_of,
        tokens_of,
        notices_of,
        near_duplicate_groups,
        training_pieces,
    ],
)
def test_malformed_bytes_are_treated_as_replacement_characters(spark, apply):
    def run_operator(texts: list[bytes]) -> list[tuple]:
        raw_df = spark.createDataFrame(
            list(enumerate(texts)), "doc_id long, text binary"
        )
        return rows(
            apply(raw_df.selectExpr("doc_id", "string(text) AS text").coalesce(1))
        )

    assert run_operator(MALFORMED_TEXTS) == run_operator(
        [text.decode(errors="replace").encode() for text in MALFORMED_TEXTS]
    )


@pytest.fixture
def pages(spark):
    html = (
        b'caf\xe9 <link rel="canonical" title="\xff" href="http://blocked.test/\xe9">'
    )
    raw_df = spark.createDataFrame(
        [(1, b"http://a.test/\xe9", html)], "id long, a binary, b binary"
    )
    return raw_df.selectExpr(
        "id AS page_id", "string(a) AS url", "string(b) AS html"
    ).coalesce(1)


def test_malformed_page_is_blocked_by_its_canonical_url(spark, pages):
    rules_df = spark.createDataFrame(
        [(BLOCK, "blocked.test", "/")], ["action", "host", "path"]
    )
    assert rows(classify_pages(pages, rules_df).select("path", "verdict")) == [
        ("/�", BLOCK)
    ]


def test_malformed_page_is_archived_byte_for_byte(spark, pages, tmp_path):
    archive_pages(pages, str(tmp_path), "2024-05-01T00:00:00Z")
    (record,) = read_warc(spark, str(tmp_path)).collect()
    assert record.target_uri == "http://a.test/�"
    assert record.payload == pages.selectExpr("binary(html)").first()[0]
