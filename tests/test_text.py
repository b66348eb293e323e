"""Check text normalisation and encoding against brute-force references. Inline posts are synthetic."""

import unicodedata

import pytest
from pyspark.sql.functions import col, lit

from postlens.functions.unicode import NORMAL_FORMS
from postlens.operators.lookup import lookup_join
from postlens.operators.normalization import Lexicon, Normalizer
from postlens.queries import scoring, text
from postlens.sources.tables import read_table
from tests import brute_force
from tests.support import (
    assert_same_rows,
    query_duckdb,
    get_physical_plan,
    rows,
    values,
)


@pytest.fixture(params=["small_data", "awkward_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def posts(data_dir) -> list[tuple]:
    return query_duckdb(data_dir, "SELECT post_id, tweet_text FROM labelled_posts")


@pytest.fixture
def lexicon(data_dir) -> dict[str, str]:
    return brute_force.build_lexicon(
        query_duckdb(data_dir, "SELECT variant, standard FROM spelling_lexicon")
    )


def compute_expected_rows(posts, transform, null_result) -> list[tuple]:
    return [
        (post_id, *(null_result if body is None else transform(body)))
        for post_id, body in posts
    ]


def test_unicode_normal_forms(spark, data_dir, posts):
    def compute_normal_forms(body):
        return [unicodedata.normalize(form, body) for form in NORMAL_FORMS]

    actual = text.unicode_normalize(spark, data_dir).collect()
    assert_same_rows(
        actual, compute_expected_rows(posts, compute_normal_forms, [None] * 4)
    )


def test_strips_combining_marks(spark, data_dir, posts):
    def strip_marks(body):
        forms = [
            body,
            unicodedata.normalize("NFKC", body),
            unicodedata.normalize("NFKD", body),
        ]
        return map(brute_force.without_marks, forms)

    actual = text.strip_combining(spark, data_dir).collect()
    assert_same_rows(actual, compute_expected_rows(posts, strip_marks, [None] * 3))


def test_case_folding(spark, data_dir, posts):
    expected = compute_expected_rows(
        posts, lambda body: (brute_force.fold(body), body.casefold()), [None] * 2
    )
    assert_same_rows(text.casefold_text(spark, data_dir).collect(), expected)


def test_spelling_correction_with_inline_and_joined_lexicons(
    spark, data_dir, posts, lexicon
):
    expected = compute_expected_rows(
        posts, lambda body: brute_force.apply_lexicon(body, lexicon), (None, 0)
    )
    assert_same_rows(text.normalize_spelling(spark, data_dir).collect(), expected)

    joined_lexicon = Lexicon(
        read_table(spark, data_dir, "spelling_lexicon"), max_inline_entries=1
    )
    posts_df = read_table(spark, data_dir, "labelled_posts")
    corrected_df = joined_lexicon.correct(posts_df, "tweet_text", "out", "n")
    assert "Join" in get_physical_plan(corrected_df)
    assert_same_rows(corrected_df.select("post_id", "out", "n").collect(), expected)


def test_normalisation(spark, data_dir, posts, lexicon):
    expected = compute_expected_rows(
        posts, lambda body: [brute_force.normalize(body, lexicon)], [None]
    )
    assert_same_rows(text.normalize_text(spark, data_dir).collect(), expected)
    encoded = [
        (post_id, brute_force.positions(body))
        for post_id, body in expected
        if body is not None
    ]
    assert_same_rows(text.embed_normalized(spark, data_dir).collect(), encoded)


def test_token_feature_indices(spark, data_dir, posts):
    expected = [
        (post_id, encoder_name, brute_force.positions(preprocess(body)))
        for post_id, body in posts
        if body is not None
        for encoder_name, preprocess in {
            "cased": str,
            "uncased": brute_force.fold,
        }.items()
    ]
    assert_same_rows(text.embed_text(spark, data_dir).collect(), expected)


def test_each_saved_model_scores_with_its_own_encoder(spark, data_dir, posts):
    models_sql = "SELECT model_id, encoder, intercept, coefficients FROM saved_models"
    preprocessors = {"cased": str, "uncased": brute_force.fold}

    def predict_probability(body, encoder_name, params):
        return (
            None
            if body is None
            else brute_force.probability(preprocessors[encoder_name](body), *params)
        )

    expected = [
        (model_id, post_id, predict_probability(body, encoder_name, params))
        for model_id, encoder_name, *params in query_duckdb(data_dir, models_sql)
        if encoder_name in preprocessors
        for post_id, body in posts
    ]
    assert_same_rows(scoring.score_posts(spark, data_dir).collect(), expected)


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, "iş ı"),
        ({"form": "NFKD"}, "ıs ı"),
        ({"collapse": False}, " iş  ı"),
        ({"fold": False}, "İş I"),
        ({"turkish": False}, "i\u0307ş i"),
    ],
)
def test_normaliser_options(spark, options, expected):
    post = spark.range(1).select(lit(" İş  I").alias("tweet_text"))
    assert values(Normalizer(**options).apply(post), "normalized") == [expected]


def test_invalid_options_are_rejected_on_construction(spark):
    for options in ({"form": "NFX"}, {"fold": "yes"}, {"lexicon": spark.range(1)}):
        with pytest.raises(ValueError):
            Normalizer(**options)


def test_invalid_utf8_passes_through_unchanged(spark):
    # These bytes are intentionally invalid UTF-8.
    invalid_utf8 = b"A  \xff B"
    post = spark.range(1).select(lit(invalid_utf8).cast("string").alias("tweet_text"))
    assert values(Normalizer().apply(post), col("normalized").cast("binary")) == [
        invalid_utf8
    ]


def test_lexicon_lookup_applies_only_to_tokens(spark):
    entries = spark.createDataFrame(
        [(":)", "gül"), (" ", "_"), ("a", "")], ["variant", "standard"]
    )
    post = spark.range(1).select(lit("b:)b a").alias("text"))
    assert values(Lexicon(entries).correct(post, "text", "out"), "out") == ["b:)b "]


def test_lookup_join_gives_same_result_above_broadcast_threshold(spark):
    keys_df = spark.range(900).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(0, 900, 7).selectExpr("id AS key", "id * 2 AS value")
    sort_merge_df = lookup_join(
        keys_df, lookup_df, ["key"], max_broadcast_bytes=10, hot_keys=3
    )
    assert "SortMergeJoin" in get_physical_plan(sort_merge_df)
    expected = rows(keys_df.join(lookup_df, "key", "left"))
    assert (
        rows(sort_merge_df)
        == rows(lookup_join(keys_df, lookup_df, ["key"]))
        == expected
    )
