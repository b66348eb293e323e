"""Corpus-based spelling correction for informal Turkish, with no external lexicon.

Most words in a large corpus are spelled correctly, so word frequencies identify the standard
spellings. A suffix analyser extends these to unseen inflections, and bigram counts disambiguate
between candidate corrections within each sentence.

There is no pairwise word comparison. Each known word generates a few informal variants, so all
tables stay proportional to the vocabulary, and candidates are selected by aggregation and lookup.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    log2,
    map_from_entries,
    map_keys,
    struct,
    transform,
    try_element_at,
    when,
)

from postlens.functions import turkish
from postlens.functions.strings import (
    SENTENCE_BOUNDARY_PATTERN,
    transform_tokens,
    join_segments,
    split_segments,
)
from postlens.functions.unicode import casefold, unicode_normalize
from postlens.operators.lookup import lookup_join
from postlens.workspace import materialize, map_concurrently

_MIN_MAJORITY_RATIO = 2
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]++"
# Links, mentions, hashtags, HTML entities and suffixes after an apostrophe are never corrected.
_NON_WORD_PATTERN = r"(?:https?://\S*+|[@#&][\p{L}\p{M}\p{N}_]++|(?<=\p{L})['’]\p{L}++|[^\p{L}\p{M}\p{N}])++"


@dataclass(frozen=True)
class SpellingModel:
    """Lookup tables from `fit_spelling_model`. Both can be saved and applied to other posts.

    ``defaults`` maps each possibly misspelled ``word`` to its most likely spelling, ``reading``.
    ``contexts`` does the same given a ``neighbour`` on one ``side``, with a ``support`` count.
    """

    defaults: DataFrame
    contexts: DataFrame

    def as_lexicon(self) -> DataFrame:
        """Return the context-free corrections as a ``variant, standard`` table for `Normalizer`."""
        corrections = self.defaults.filter(col("word") != col("reading"))
        return corrections.selectExpr("word AS variant", "reading AS standard")


def fit_spelling_model(posts: DataFrame, text_col: str = "tweet_text") -> SpellingModel:
    """Fit a spelling model from unigram and bigram counts computed in a single scan.

    Duplicate texts are weighted by ``floor(log2(count)) + 1``, so a misspelled slogan posted a
    million times cannot dominate the counts.
    """
    weighted_texts = posts.groupBy(text_col).agg(
        (floor(log2(count("*"))) + 1).alias("n")
    )
    words = explode_words_with_context(weighted_texts, text_col)
    bigrams = materialize(words.groupBy("before", "word").agg(F.sum("n").alias("n")))
    vocabulary = materialize(bigrams.groupBy("word").agg(F.sum("n").alias("n")))

    all_candidates = _informal_spelling_candidates(vocabulary).unionByName(
        _joined_word_candidates(bigrams)
    )
    word_counts = vocabulary.withColumnRenamed("n", "n_typed")
    candidates = materialize(
        all_candidates.join(word_counts, "word").filter(col("n") > col("n_typed"))
    )

    # A word nearly as frequent as its candidate is likely correct, so only context can override it.
    is_dominant = col("n") >= _MIN_MAJORITY_RATIO * col("n_typed")
    default = when(is_dominant, col("reading")).otherwise(col("word")).alias("reading")
    scored = candidates.select("word", default, "n").unionByName(
        _inflection_candidates(vocabulary)
    )
    defaults = scored.groupBy("word").agg(best_candidate("n").alias("reading"))
    tables = [defaults, _best_candidates_by_context(bigrams, candidates)]
    return SpellingModel(*map_concurrently(posts.sparkSession, materialize, tables))


def correct_spelling(
    posts: DataFrame,
    model: SpellingModel,
    key: str = "post_id",
    text_col: str = "tweet_text",
) -> DataFrame:
    """Add ``corrected`` and ``n_corrected``, preserving case and the text between words.

    ``key`` must be unique. Only possibly misspelled words are shuffled.
    """
    words = lookup_join(
        explode_words_with_context(posts.select(key, text_col), text_col),
        model.defaults,
        ["word"],
    )
    correctable = materialize(words.filter(isnotnull("reading") | col("stretched")))
    for side in ("before", "after"):
        context_lookup = model.contexts.filter(col("side") == side).select(
            "word",
            col("neighbour").alias(side),
            struct("support", "reading").alias(f"_{side}"),
        )
        with_ascii_neighbour = correctable.withColumn(side, turkish.ascii_form(side))
        correctable = lookup_join(with_ascii_neighbour, context_lookup, ["word", side])

    correction = coalesce(greatest("_before", "_after")["reading"], "reading", "word")
    return replace_words(
        posts, correctable.withColumn("reading", correction), key, text_col
    )


def replace_words(
    posts: DataFrame, words: DataFrame, key: str, text_col: str
) -> DataFrame:
    """Apply word-level corrections, adding ``corrected`` and ``n_corrected``.

    ``words`` holds rows from `explode_words_with_context`, with the replacement in ``reading``.
    """
    replacement = struct("slot", turkish.match_case("reading", "typed"))
    replacements = (
        words.filter(col("stretched") | (col("reading") != col("word")))
        .groupBy(key)
        .agg(map_from_entries(collect_list(replacement)).alias("_changes"))
    )
    segments = transform(
        _pieces(text_col),
        lambda segment, index: coalesce(try_element_at("_changes", index), segment),
    )
    n_corrected = coalesce(array_size(map_keys("_changes")), lit(0)).cast("bigint")
    return (
        posts.join(replacements, key, "left")
        .withColumns({"corrected": join_segments(segments), "n_corrected": n_corrected})
        .drop("_changes")
    )


def _pieces(text_col: str) -> Column:
    return split_segments(text_col, _WORD_PATTERN, _NON_WORD_PATTERN)


def explode_words_with_context(posts: DataFrame, text_col: str) -> DataFrame:
    """Return one row per word: raw (``typed``), normalised (``word``) and its sentence neighbours."""

    def normalize(words: Column) -> Column:
        return turkish.unstretch(casefold(unicode_normalize(words, "NFC")))

    def build_word_struct(word: Column, index: Column) -> Column:
        segment_index = 2 * index + 1

        def get_neighbour(offset: int) -> Column:
            separator = get("_pieces", segment_index + offset)
            same_sentence = (separator == " ") | ~separator.rlike(
                SENTENCE_BOUNDARY_PATTERN
            )
            return when(same_sentence, get("_plain", index + offset))

        return struct(
            segment_index.alias("slot"),
            get("_pieces", segment_index).alias("typed"),
            word.alias("word"),
            get_neighbour(-1).alias("before"),
            get_neighbour(1).alias("after"),
        )

    passthrough_cols = [name for name in posts.columns if name != text_col]
    return (
        posts.withColumn("_pieces", _pieces(text_col))
        .withColumn("_plain", transform_tokens("_pieces", normalize))
        .select(*passthrough_cols, inline(transform("_plain", build_word_struct)))
        .withColumn("stretched", turkish.is_elongated("typed"))
    )


def _informal_spelling_candidates(vocabulary: DataFrame) -> DataFrame:
    """Generate the informal variants (``word``) of each vocabulary entry (``reading``)."""
    variants = array(
        turkish.ascii_form("reading"),
        turkish.consonant_form("reading"),
        "spoken",
        turkish.ascii_form("spoken"),
    )
    return (
        vocabulary.withColumnRenamed("word", "reading")
        .withColumn("spoken", turkish.spoken_form("reading"))
        .select(explode(array_distinct(variants)).alias("word"), "reading", "n")
        .filter(col("word") != col("reading"))
    )


def _joined_word_candidates(bigrams: DataFrame) -> DataFrame:
    """Return repeated bigrams ending in a particle as corrections for their unspaced forms."""
    particle_bigrams = bigrams.filter(
        (col("n") > 1) & isnotnull("before") & turkish.is_particle("word")
    )
    return particle_bigrams.select(
        concat("before", "word").alias("word"),
        concat_ws(" ", "before", "word").alias("reading"),
        "n",
    )


def _inflection_candidates(vocabulary: DataFrame) -> DataFrame:
    """Restore Turkish diacritics in words whose stem is known from other inflections.

    These candidates get a count of 0, so any candidate observed in the corpus ranks higher.
    """
    analysed = vocabulary.select("*", inline(turkish.analyses("word")))
    analysed = materialize(
        analysed.withColumn("plain_stem", turkish.ascii_form("stem"))
    )
    stems = (
        analysed.filter(turkish.inflect("stem", "ending") == col("word"))
        .groupBy("plain_stem", col("stem").alias("reading"))
        .agg(F.sum("n").alias("n"))
        .groupBy("plain_stem")
        .agg(best_candidate("n").alias("known_stem"), F.max("n").alias("n_stem"))
    )
    ascii_words = analysed.filter(col("word") == turkish.ascii_form("word"))
    return (
        ascii_words.join(stems, "plain_stem")
        .withColumn("reading", turkish.inflect("known_stem", "ending"))
        .filter(
            (col("n_stem") > col("n")) & (turkish.ascii_form("reading") == col("word"))
        )
        .groupBy("word")
        .agg(best_candidate("n_stem").alias("reading"))
        .filter(col("reading") != col("word"))
        .withColumn("n", lit(0))
    )


def _best_candidates_by_context(bigrams: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the most frequent candidate for each possibly misspelled word, side and neighbour.

    Neighbours are ASCII-folded, because authors who omit diacritics in one word tend to omit them
    in the next. The original word is also a candidate, with its count reduced by one to exclude
    the occurrence being corrected.
    """
    identity_candidates = candidates.select("word", col("word").alias("reading"))
    spellings = candidates.select("word", "reading").union(identity_candidates)
    spellings = spellings.groupBy("reading").agg(collect_set("word").alias("spellings"))
    context_counts = bigrams.filter(isnotnull("before")).selectExpr(
        "stack(2, 'before', before, word, 'after', word, before) AS (side, neighbour, reading)",
        "n",
    )
    support = F.sum("n") - (col("word") == col("reading")).cast("int")
    return (
        lookup_join(context_counts, materialize(spellings), ["reading"])
        .withColumn("word", explode("spellings"))
        .groupBy(
            "word",
            "side",
            turkish.ascii_form("neighbour").alias("neighbour"),
            "reading",
        )
        .agg(support.alias("support"))
        .filter(col("support") > 0)
        .groupBy("word", "side", "neighbour")
        .agg(
            best_candidate("support").alias("reading"),
            F.max("support").alias("support"),
        )
    )


def best_candidate(weight_col: str) -> Column:
    """Aggregate to the ``reading`` with the highest weight, breaking ties deterministically."""
    return F.max(struct(weight_col, "reading"))["reading"]
