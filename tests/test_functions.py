"""Tests for column expressions using hand-written inputs. All texts are synthetic."""

import sys
import unicodedata
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, struct, substring_index

from postlens.functions import dates, hashing, records, strings, turkish, unicode
from postlens.sources.tables import create_small_table
from tests import brute_force
from tests.support import values


@pytest.fixture(scope="session")
def apply(spark):
    def evaluate(function, texts):
        df = create_small_table(
            spark, [{"text": text} for text in texts], "text string"
        )
        return values(df, function("text"))

    return evaluate


EXAMPLES = {
    strings.trim_padding: {
        "\x00\t a b\x1f ": "a b",
        "\xa0a\x7f": "\xa0a\x7f",
        " ": "",
        None: None,
    },
    strings.is_blank: {
        None: True,
        "": True,
        "\x00 \n": True,
        "\xa0": False,
        " a": False,
    },
    strings.clean_line: {
        "\t a\r\n\tb  c\n": "a b  c",
        "a \n b": "a   b",
        "\n": "",
        None: None,
    },
    strings.strip_carriage_returns: {"\ra \r\r": "\ra ", "\r": ""},
    strings.collapse_whitespace: {
        " a\xa0\x1c b\n": "a b",
        "a\u200bb": "a\u200bb",
        "\x85": "",
    },
    strings.sentences: {
        "A b. C!? D": ["A b.", "C!?", "D"],
        " 3.5 x.y\nz.\u3000\x1c. ": ["3.5 x.y\nz.", "."],
        "a. a.": ["a.", "a."],
        "\xa0": [],
        None: None,
    },
    strings.tokens: {"a_b ½x, q\u0301r 😂": ["a", "b", "½x", "q", "r"], "!": []},
    strings.parse_count: {
        " +12\t": 12,
        "-1": -1,
        "007": 7,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
        **dict.fromkeys(
            [str(2**63), "12.0", "12,400", "1e3", "٣", "\xa01", "1 2", "-", "", None]
        ),
    },
    strings.file_name: {"file:///a/b%20c+d%25.csv": "b c+d%.csv"},
    dates.month_bucket: {
        "2019-03-07": "2019-03",
        "a-b-c": "a-b",
        "2019-03-07--": "2019-03",
        "--x": "-",
        None: "null",
        **dict.fromkeys(["2019-03-", "2019/03/07", "1-2-3-4", ""], "unknown"),
    },
    dates.first_period: {"x12020-013 2019-12": "2020-01", "31-01-2020": None},
    dates.creation_month: {
        "2019-13-07 10:00": "2019-13",
        "Thu Dec 02 06:01:15 +0000 2020": "2020-12",
        **dict.fromkeys(
            [" 2019-03-07", "Thu DEC 02 06:01:15 +0000 2020", "", None], "unknown"
        ),
    },
    dates.feed_hour: {
        "Mon Jan 02 06:59:59 +0000 2020": "2020-01-02 06:00",
        "Sun Mar 08 02:30:00 +0000 2020": "2020-03-08 02:00",
        "Wed Jan 01 01:30:00 +0300 2020": "2019-12-31 22:00",
        "Wed Jan 01 01:30:00 -0030 2020": "2020-01-01 02:00",
        **dict.fromkeys(
            ["Sun Feb 30 06:01:15 +0000 2020", "Thu Jan 02 06:59:60 +0000 2020", "x"]
        ),
        **dict.fromkeys(
            ["Thu Jan 02 06:01:15 +9999 2020", "Thu Jan 02 06:01:15 +0060 2020"]
        ),
        "Xyz Jan 02 06:01:15 +0000 2020": None,
    },
    turkish.ascii_form: {"çiğdem ışığı": "cigdem isigi"},
    turkish.consonant_form: {"selam": "slm", "su": None},
    turkish.spoken_form: {
        "geliyorum": "geliyom",
        "yapacağız": "yapıcaz",
        "kitap": None,
    },
    turkish.unstretch: {"çoook": "çok", "elli": "elli", "1000": "1000", "www": "www"},
}


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_examples(apply, function):
    expected = EXAMPLES[function]
    assert dict(zip(expected, apply(function, expected))) == expected


def test_records_are_parsed_from_the_right(apply):
    def parse(line):
        return struct(*records.parse_record_fields(line).values())

    malformed = [
        "",
        "1,2,true",
        "a,1,2,True",
        "a,1,2,true\n",
        "a,+1,2,true",
        "a,1,true",
    ]
    expected = dict.fromkeys(malformed, (None,) * 4) | {
        "a, b, true,10,20,false": ("a, b, true", 10, 20, False),
        ",-1,0,true": ("", -1, 0, True),
        f"😂\u2028,{2**63},1,true": ("😂\u2028", None, 1, True),
    }
    assert dict(zip(expected, apply(parse, expected))) == expected


def test_format_record_propagates_null(apply):
    def build_record(text):
        return records.format_record(text, lit(10), lit(20), lit(True))

    assert apply(build_record, ["hi", None]) == ["hi,10,20,true", None]


def test_unicode_functions_match_python_for_all_assigned_characters(apply):
    excluded_categories = ("Cn", "Co", "Cs")
    characters = map(chr, range(sys.maxunicode))
    assigned = [
        char
        for char in characters
        if unicodedata.category(char) not in excluded_categories
    ]
    texts = [
        "|".join(assigned[start : start + 500])
        for start in range(0, len(assigned), 500)
    ]
    assert apply(unicode.casefold, texts) == list(map(brute_force.fold, texts))
    assert apply(partial(unicode.casefold, turkish=False), texts) == list(
        map(str.casefold, texts)
    )
    assert apply(unicode.strip_combining, texts) == list(
        map(brute_force.without_marks, texts)
    )
    assert apply(strings.collapse_whitespace, texts) == [
        " ".join(text.split()) for text in texts
    ]
    for form in unicode.NORMAL_FORMS:
        expected = [unicodedata.normalize(form, text) for text in texts]
        assert apply(partial(unicode.unicode_normalize, form=form), texts) == expected


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("aIİsş\u0327\u0307\u0301\u0345ﬁ´ .\n1𝐚\ufe0f가"), min_size=30))
def test_handles_combining_character_sequences(apply, texts):
    composed = [unicodedata.normalize("NFKC", text) for text in texts]
    assert apply(unicode.unicode_normalize, texts) == composed
    assert apply(hashing.token_positions, texts) == list(
        map(brute_force.positions, texts)
    )
    assert (
        apply(lambda text: strings.join_segments(strings.split_segments(text)), texts)
        == texts
    )


def test_unknown_normal_forms_are_rejected():
    with pytest.raises(ValueError, match="normal form"):
        unicode.unicode_normalize("text", "nfc")


def test_samples_with_different_salts_are_independent(spark):
    in_sample, in_split = (
        hashing.is_sampled("id", 0.5, salt, 42) for salt in ("sample", "split")
    )
    assert spark.range(40_000).filter(in_sample & in_split).count() == pytest.approx(
        10_000, abs=400
    )


def test_suffixes_follow_vowel_harmony(apply):
    def inflect(text):
        return turkish.inflect(
            substring_index(text, "+", 1), substring_index(text, "+", -1)
        )

    expected = {
        "göz+lerimizden": "gözlerimizden",
        "göz+umuz": "gözümüz",
        "çalış+iyorum": "çalışıyorum",
        "gül+mus": "gülmüş",
        "yaz+acagim": "yazacağım",
        "tv+de": "tvde",
        "ev+": "ev",
    }
    assert dict(zip(expected, apply(inflect, expected))) == expected


def test_word_has_one_analysis_per_valid_suffix(apply):
    (actual,) = apply(turkish.analyses, ["gözlerim"])
    assert actual == [
        ("göz", "lerim"),
        ("gözler", "im"),
        ("gözleri", "m"),
        ("gözlerim", ""),
    ]
