"""Tests for morpheme-based spelling correction. Sentences and misspellings are synthetic."""

import random
from collections import Counter

from postlens.operators.inflection import (
    correct_inflected,
    fit_language_model,
    generate_word_forms,
)
from postlens.queries.text import correct_informal_posts
from postlens.sources.tables import read_table
from tests.brute_force import TOKEN_PATTERN, fold
from tests.support import query_duckdb, rows

MORPHEMES = [
    *[(stem, 0, "back") for stem in ("acı", "açı", "dar", "kitap")],
    *[(stem, 0, "front") for stem in ("biber", "göz")],
    *[("lar", 1, "back"), ("ler", 1, "front"), ("dan", 3, "back"), ("den", 3, "front")],
]
CORRECTIONS = {
    "Aci biber": ("Acı biber", 1),
    "dar aci!": ("dar açı!", 1),
    "GOZLERDEN, ktplr gözlerrr gözdenn bibre": (
        "GÖZLERDEN, kitaplar gözler gözden biber",
        5,
    ),
    "@goz #aci gözlar John 12": ("@goz #aci gözlar John 12", 0),
    "": ("", 0),
    None: (None, 0),
}


def dictionary(spark):
    return spark.createDataFrame(MORPHEMES, "morpheme string, slot int, harmony string")


def posts(spark, texts):
    return spark.createDataFrame(
        list(enumerate(texts)), "post_id bigint, tweet_text string"
    )


def maybe_misspell(word: str, rng: random.Random) -> str:
    misspellings = [
        word.translate(str.maketrans("çğıöşü", "cgiosu")),
        word[0] + word[1:].translate(str.maketrans("", "", "aeıioöuü")),
        word + word[-1] * rng.randint(1, 4),
        word[:-2] + word[:-3:-1],
    ]
    return rng.choice(misspellings) if len(word) > 4 and rng.random() < 0.3 else word


def test_word_forms_follow_vowel_harmony_and_slot_order(spark):
    forms_df = generate_word_forms(dictionary(spark)).filter("stem = 'göz'")
    assert rows(forms_df.select("word")) == [
        ("göz",),
        ("gözden",),
        ("gözler",),
        ("gözlerden",),
    ]


def test_correction_uses_context_and_handles_unseen_inflections(spark):
    train_rows = [("Acı biber.",), ("Dar açı.",)] * 5 + [(None,)]
    model = fit_language_model(
        dictionary(spark), spark.createDataFrame(train_rows, "sentence string")
    )
    actual = correct_inflected(posts(spark, CORRECTIONS), model).collect()
    assert {
        row.tweet_text: (row.corrected, row.n_corrected) for row in actual
    } == CORRECTIONS


def test_corrects_held_out_sentences_with_few_false_positives(spark, small_data):
    holdout_filter = "sentence_id % 20 = 0"
    sentences_df = read_table(spark, small_data, "standard_sentences", spread=True)
    holdout_df = sentences_df.filter(holdout_filter).select("sentence")
    train_df = sentences_df.join(holdout_df, "sentence", "left_anti")
    model = fit_language_model(read_table(spark, small_data, "morphemes"), train_df)

    rng = random.Random(0)
    originals = [
        TOKEN_PATTERN.findall(fold(sentence or "")) for (sentence,) in rows(holdout_df)
    ]
    noisy_texts = [
        " ".join(maybe_misspell(word, rng) for word in words) for words in originals
    ]
    outcomes = Counter()
    for row in correct_inflected(posts(spark, noisy_texts), model).collect():
        token_lists = (
            originals[row.post_id],
            row.tweet_text.split(),
            row.corrected.split(),
        )
        outcomes.update(
            (noisy == expected, actual == expected)
            for expected, noisy, actual in zip(*token_lists)
        )
    assert outcomes[False, True] > 0.95 * (
        outcomes[False, True] + outcomes[False, False]
    )
    assert outcomes[True, False] < 0.002 * outcomes[True, True]


def test_returns_one_row_per_informal_post(spark, small_data):
    corrected_df = correct_informal_posts(spark, small_data)
    expected = query_duckdb(
        small_data, "SELECT post_id, tweet_text ISNULL FROM informal_posts ORDER BY 1"
    )
    assert rows(corrected_df.selectExpr("post_id", "corrected IS NULL")) == expected
