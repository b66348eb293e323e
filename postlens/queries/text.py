"""Queries that clean, normalise and encode post text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from postlens.functions import strings, unicode
from postlens.ml.encoders import (
    NormalizingEncoder,
    StoredTransformer,
    TokenEncoder,
    repartition_for_encoding,
)
from postlens.ml.encodings import ENCODING
from postlens.operators import inflection, morphology, normalization
from postlens.operators.curation import is_complete, format_text_record
from postlens.operators.sampling import drop_null_text
from postlens.queries import sql_terms as terms
from postlens.sources.tables import read_table


def clean_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each post and collapse it to a single line."""
    posts = read_table(spark, data_dir, "labelled_posts")
    return posts.select("post_id", strings.clean_line("tweet_text").alias("line"))


CLEAN_LINE_SQL = (
    f"SELECT post_id, {terms.clean_text('tweet_text')} AS line FROM labelled_posts"
)


def format_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each complete archive post as a ``text,followers,following,verified`` line."""
    complete_posts = read_table(spark, data_dir, "archive_posts").filter(is_complete())
    return complete_posts.select("id", format_text_record().alias("line"))


FORMAT_RECORD_SQL = f"""
    SELECT id, {terms.TEXT_RECORD} AS line FROM archive_posts WHERE {terms.HAS_REQUIRED_FIELDS}"""


def collapse_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each post and replace consecutive whitespace with a single space."""
    collapsed = strings.collapse_whitespace("tweet_text")
    return _posts(spark, data_dir).select("post_id", collapsed.alias("collapsed"))


COLLAPSE_WHITESPACE_SQL = f"""
    SELECT post_id, trim(regexp_replace(tweet_text, '{terms.WHITESPACE_PATTERN}+', ' ', 'g'), ' ') AS collapsed
    FROM labelled_posts"""


def unicode_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post in all four Unicode normalisation forms."""
    normalized_cols = [
        unicode.unicode_normalize("tweet_text", form).alias(form.lower())
        for form in unicode.NORMAL_FORMS
    ]
    return _posts(spark, data_dir).select("post_id", *normalized_cols)


def strip_combining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip combining marks from the raw, NFKC and NFKD forms of each post.

    Turkish letters such as s-cedilla (U+015F) keep their diacritics with NFKC but not with NFKD.
    """
    text_variants = {
        "stripped": col("tweet_text"),
        "after_nfkc": unicode.unicode_normalize("tweet_text", "NFKC"),
        "after_nfkd": unicode.unicode_normalize("tweet_text", "NFKD"),
    }
    stripped_cols = [
        unicode.strip_combining(text).alias(name)
        for name, text in text_variants.items()
    ]
    return _posts(spark, data_dir).select("post_id", *stripped_cols)


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each post into one row per sentence, with its position in the post."""
    return normalization.split_sentences(_posts(spark, data_dir))


SPLIT_SENTENCES_SQL = rf"""
    SELECT post_id, generate_subscripts(pieces, 1)::INT - 1 AS pos, unnest(pieces) AS sentence
    FROM (
        SELECT post_id,
               regexp_replace(tweet_text, '^{terms.WHITESPACE_PATTERN}+|{terms.WHITESPACE_PATTERN}+$', '', 'g') AS stripped,
               regexp_replace(stripped, '([.!?]){terms.WHITESPACE_PATTERN}+', '\1' || chr(65535), 'g') AS marked,
               string_split(marked, chr(65535)) AS pieces
        FROM labelled_posts)
    WHERE stripped <> ''"""


def normalize_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace informal spellings using the lexicon and count the replacements per post."""
    lexicon = normalization.Lexicon(read_table(spark, data_dir, "spelling_lexicon"))
    corrected = lexicon.correct(
        _posts(spark, data_dir), "tweet_text", "corrected", "n_replaced"
    )
    return corrected.select("post_id", "corrected", "n_replaced")


def casefold_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-fold each post, with and without the Turkish rule for dotted and dotless I."""
    return _posts(spark, data_dir).select(
        "post_id",
        unicode.casefold("tweet_text").alias("folded_turkish"),
        unicode.casefold("tweet_text", turkish=False).alias("folded_default"),
    )


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise whitespace, Unicode form, combining marks, spelling and case for uncased models."""
    normalized = lexicon_normalizer(spark, data_dir).apply(_posts(spark, data_dir))
    return normalized.select("post_id", "normalized")


def normalize_morphology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct informal Turkish in each post using a spelling model fitted on all posts."""
    posts = _posts(spark, data_dir)
    corrected = morphology.correct_spelling(posts, morphology.fit_spelling_model(posts))
    return corrected.select("post_id", "corrected", "n_corrected")


def correct_informal_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct informal posts using a language model fitted on morphemes and standard sentences."""
    sentences = read_table(spark, data_dir, "standard_sentences", spread=True)
    model = inflection.fit_language_model(
        read_table(spark, data_dir, "morphemes"), sentences
    )
    posts = read_table(spark, data_dir, "informal_posts", spread=True)
    return inflection.correct_inflected(posts, model).select(
        "post_id", "corrected", "n_corrected"
    )


def embed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nonzero indices of each post's 768 binary features, both cased and uncased."""
    encodings = [
        struct(
            lit(encoder.name).alias("encoder"),
            encoder.positions("tweet_text").alias("positions"),
        )
        for encoder in (TokenEncoder(), TokenEncoder(uncased=True))
    ]
    return drop_null_text(_posts(spark, data_dir)).select(
        "post_id", inline(array(*encodings))
    )


def embed_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nonzero indices of each post's 768 binary features after text normalisation."""
    encoder = NormalizingEncoder(lexicon_normalizer(spark, data_dir))
    encoded = encoder.encode(drop_null_text(_posts(spark, data_dir)))
    return encoded.select("post_id", col(ENCODING).alias("positions"))


def embed_text_transformer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each post as 768 ``features`` with the stored cased and uncased transformers."""
    models = read_table(spark, data_dir, "encoder_models")
    posts = repartition_for_encoding(drop_null_text(_posts(spark, data_dir)))
    for encoder_name in ("cased", "uncased"):
        encoder = StoredTransformer.from_table(
            models, uncased=encoder_name == "uncased"
        )
        posts = encoder.encode(posts).withColumnRenamed(ENCODING, encoder_name)
    return posts.unpivot("post_id", ["cased", "uncased"], "encoder", "features")


def lexicon_normalizer(spark: SparkSession, data_dir: str) -> normalization.Normalizer:
    """Build the default normaliser with the spelling lexicon from ``data_dir``."""
    return normalization.Normalizer(
        lexicon=read_table(spark, data_dir, "spelling_lexicon")
    )


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = read_table(spark, data_dir, "labelled_posts", spread=True)
    return posts.select("post_id", "tweet_text")
