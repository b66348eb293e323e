"""Tests for the spelling model fitted on posts. The example sentences are synthetic."""

from collections import Counter, defaultdict

import pytest
import regex

from postlens.operators.morphology import correct_spelling, fit_spelling_model
from postlens.operators.normalization import Normalizer
from postlens.queries.text import normalize_morphology
from tests.brute_force import fold
from tests.support import query_duckdb

STANDARD_TEXTS = [
    "Selam, bugün hava çok güzel.",
    "Şimdi eve geliyorum. Yarın yapacağım!",
    "Şu kitap benim. Şu adam kim?",
    "Bir bardak su iç.",
    "Sen de gelir misin?",
    "Gözler ve gözlerim, göz.",
    "Acı biber ye. Dar açı çiz.",
]
CORRECTIONS = {
    "bugun hava cok guzel": "bugün hava çok güzel",
    "Slm,  COOOK  Guzelll!!!": "Selam,  ÇOK  Güzel!!!",
    "eve geliyom, yarin yapicam": "eve geliyorum, yarın yapacağım",
    "su kitap": "şu kitap",
    "bardak su": "bardak su",
    "soğuk su": "soğuk su",
    "aci biber": "acı biber",
    "dar aci": "dar açı",
    "dar. aci biber": "dar. acı biber",
    "gelirmisin": "gelir misin",
    "gozlerimizden": "gözlerimizden",
}
UNCHANGED_TEXTS = [
    None,
    "",
    " \n",
    "@cok #guzel https://x.example/cok?www 1000 Ali'su",
    "yeni kelime",
]


@pytest.fixture(scope="module")
def corrected(spark) -> dict:
    texts = 10 * STANDARD_TEXTS + [*CORRECTIONS, *UNCHANGED_TEXTS]
    posts = spark.createDataFrame(
        list(enumerate(texts)), "post_id bigint, tweet_text string"
    )
    results = correct_spelling(posts, fit_spelling_model(posts)).collect()
    assert len(results) == len(texts)
    return {row.tweet_text: row for row in results}


@pytest.mark.parametrize("informal", CORRECTIONS)
def test_corrects_informal_spelling(corrected, informal):
    assert corrected[informal].corrected == CORRECTIONS[informal]


def test_preserves_text_that_needs_no_correction(corrected):
    for text in STANDARD_TEXTS + UNCHANGED_TEXTS:
        assert (corrected[text].corrected, corrected[text].n_corrected) == (text, 0)


def test_counts_corrections(corrected):
    assert corrected["bugun hava cok guzel"].n_corrected == 3


def test_misspelling_in_duplicate_posts_does_not_become_standard(spark):
    text_expr = "if(id < 40, concat('güzel ', id), 'guzel') AS tweet_text"
    posts = spark.range(20_000).selectExpr("id AS post_id", text_expr)
    model = fit_spelling_model(posts)
    assert model.defaults.collect() == [("guzel", "güzel")]
    normalized = Normalizer(lexicon=model.as_lexicon()).apply(posts)
    assert normalized.filter("normalized = 'güzel'").count() == 20_000 - 40


def test_corrections_match_held_out_lexicon(spark, large_data):
    standards = defaultdict(set)
    entries = query_duckdb(
        large_data, "FROM spelling_lexicon WHERE COLUMNS(*) IS NOT NULL"
    )
    for variant, standard in entries:
        standards[fold(variant)].add(fold(standard))
    original_texts = dict(
        query_duckdb(large_data, "SELECT post_id, tweet_text FROM labelled_posts")
    )
    tokenize = regex.compile(r"[\p{L}\p{M}\p{N}]+").findall
    standard_words = set().union(*standards.values()) - standards.keys()

    outcomes = Counter()
    for post_id, corrected_text, _ in (
        normalize_morphology(spark, large_data).dropna().collect()
    ):
        before, after = (
            Counter(tokenize(fold(text)))
            for text in (original_texts[post_id], corrected_text)
        )
        for word, count in before.items():
            category = (
                "variant"
                if word in standards
                else "proper" if word in standard_words else "unlisted"
            )
            n_changed = max(count - after[word], 0)
            matches_lexicon = any(
                after[form] > before[form] for form in standards.get(word, ())
            )
            outcomes[category] += count
            outcomes[category, "fixed" if matches_lexicon else "changed"] += n_changed
    assert outcomes["variant", "fixed"] > max(7000, 0.5 * outcomes["variant"])
    assert outcomes["variant", "changed"] < 0.02 * outcomes["variant", "fixed"]
    assert outcomes["proper", "changed"] < 0.001 * outcomes["proper"]
    assert outcomes["unlisted", "changed"] < 0.02 * outcomes["unlisted"]
