"""Tests for license notice detection. The misspelled notices are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postlens.llm import queries
from postlens.llm.licenses import (
    LICENSE_NOTICES,
    LicenseNotice,
    NoticeScanner,
    scan_licenses,
)
from tests.llm.brute_force import edit_distance
from tests.llm.samples import make_documents_df, edge_case_rows, prose
from tests.support import assert_matches_sql, sort_nulls_first, rows


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "é 😀 -- ALL  Rights\nReserved.",
            [("reserved", 0, 2, "ALL  Rights\nReserved")],
        ),
        ("(c) Al rihts reserved", [("reserved", 2, 1, "Al rihts reserved")]),
        ("GNU GeneralPublic Licence v3", [("gpl", 2, 1, "GeneralPublic Licence")]),
        ("the gen eral public license", [("gpl", 1, 1, "gen eral public license")]),
        ("CC-BY-SA", [("cc-by", 0, 0, "CC-BY"), ("cc-by-sa", 0, 0, "CC-BY-SA")]),
        ("cc by cc_by", [("cc-by", 0, 0, "cc by"), ("cc-by", 0, 2, "cc_by")]),
        ("al rihts resrved, acc by, cc bye, cc\u00a0by, they submit license", []),
    ],
)
def test_matches_report_edit_distance_and_original_text_span(text, expected):
    _, matches = NoticeScanner(LICENSE_NOTICES).scan(text)
    actual = [
        (m["label"], m["edits"], m["word"], text[m["start"] : m["end"]])
        for m in matches
    ]
    assert actual == expected


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text("abc", min_size=1, max_size=4), max_size=12), st.integers(0, 3))
def test_seed_filter_misses_no_word_span_within_max_edits(words, max_edits):
    text, phrase = " ".join(words), "abc ab ca"
    starts = [i for i in range(len(text)) if f" {text}"[i] == " "]
    ends = [i for i in range(len(text) + 1) if f"{text} "[i] == " "]
    distances = {
        (a, b): edit_distance(text[a:b], phrase) for a in starts for b in ends if a < b
    }
    _, matches = NoticeScanner([LicenseNotice("x", phrase, max_edits)]).scan(text)
    assert all(
        m["edits"] == distances[m["start"], m["end"]] <= max_edits for m in matches
    )
    for (start, end), distance in distances.items():
        equal_or_better_matches = (m for m in matches if m["edits"] <= distance)
        assert distance > max_edits or any(
            m["start"] < end and start < m["end"] for m in equal_or_better_matches
        )


def test_rejects_phrase_too_short_for_max_edits():
    with pytest.raises(ValueError, match="too short"):
        LicenseNotice("x", "mit", 2)


def test_scan_handles_edge_cases_and_notice_at_end_of_long_text(spark):
    docs_df = make_documents_df(
        spark, [*edge_case_rows(), (99, prose(1, 300_000) + " Apache Licence")]
    )
    expected = [(doc_id, [], 0.0) for doc_id, _ in edge_case_rows()] + [
        (99, ["apache"], 1 - 1 / 14)
    ]
    assert rows(
        scan_licenses(docs_df).select("doc_id", "labels", "score")
    ) == sort_nulls_first(expected)
    assert rows(scan_licenses(docs_df.limit(0))) == []


def test_base_phrases_match_reference_sql(spark, tmp_path, small_data):
    texts = [text for _, text in edge_case_rows()] + [
        "CC by-cc BY all rights reserved;general public"
    ]
    docs_df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    for data_dir in (str(tmp_path), small_data):
        result_df = queries.license_notices(spark, data_dir).drop(
            "labels", "score", "matches"
        )
        assert_matches_sql(result_df, queries.BASE_PHRASES_SQL, data_dir)
