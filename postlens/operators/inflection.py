"""Spelling correction for informal posts using a morphological dictionary and a bigram model.

The dictionary defines the vocabulary: a stem followed by suffixes of the same harmony class, in
ascending slot order. Each word is expanded into a few informal spelling variants. When several
words share a variant, a bigram model trained on edited sentences disambiguates them. The model
backs off to stem and ending frequencies, so it can also rank inflections unseen in training.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    inline,
    isnotnull,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from postlens.functions import turkish
from postlens.operators.lookup import lookup_join
from postlens.operators.morphology import (
    best_candidate,
    replace_words,
    explode_words_with_context,
)
from postlens.workspace import (
    materialize,
    run_actions_concurrently,
    get_shuffle_partitions,
)

# Occurrences of a word needed before its bigram counts outweigh the unigram probabilities.
_SMOOTHING = 20
# Odds of any one informal spelling relative to the standard spelling.
_INFORMAL_SPELLING_ODDS = 0.08


@dataclass(frozen=True)
class LanguageModel:
    """Unigram statistics (``word, count, share``) and bigram counts (``first, second, count``)."""

    words: DataFrame
    pairs: DataFrame


def generate_word_forms(morphemes: DataFrame) -> DataFrame:
    """Generate every valid ``word, stem, ending`` from ``morpheme, slot, harmony`` rows."""
    suffixes = morphemes.filter("slot > 0").groupBy("harmony", "slot")
    choices = suffixes.agg(array_append(collect_set("morpheme"), "").alias("choices"))
    slots = sort_array(collect_list(struct("slot", "choices")))["choices"]

    def extend_endings(endings: Column, choices: Column) -> Column:
        def append_suffixes(ending: Column) -> Column:
            return transform(choices, lambda suffix: concat(ending, suffix))

        return array_distinct(flatten(transform(endings, append_suffixes)))

    no_suffix = array(lit("")).cast("array<string>")
    endings = choices.groupBy("harmony").agg(
        aggregate(slots, no_suffix, extend_endings).alias("endings")
    )
    stems = morphemes.filter("slot = 0").select(
        col("morpheme").alias("stem"), "harmony"
    )
    repartitioned_stems = stems.repartition(
        get_shuffle_partitions(stems.sparkSession), "stem"
    )
    forms = lookup_join(repartitioned_stems, endings, ["harmony"])
    return forms.select(
        "stem", explode(coalesce("endings", no_suffix)).alias("ending")
    ).select(concat("stem", "ending").alias("word"), "stem", "ending")


def fit_language_model(morphemes: DataFrame, sentences: DataFrame) -> LanguageModel:
    """Count unigrams and bigrams in ``sentence`` and estimate each word form's probability."""
    tokens = explode_words_with_context(sentences.select("sentence"), "sentence")
    bigrams = tokens.groupBy(
        col("before").alias("first"), col("word").alias("second")
    ).count()
    bigram_counts, forms = run_actions_concurrently(
        morphemes.sparkSession,
        lambda: materialize(bigrams),
        lambda: materialize(generate_word_forms(morphemes)),
    )
    counts = bigram_counts.groupBy(col("second").alias("word")).agg(
        F.sum("count").alias("count")
    )
    forms = lookup_join(forms, counts, ["word"]).fillna(0, "count")
    total = (forms.agg(F.sum("count")).first()[0] or 0) + 1.0

    scored_forms = forms
    for part in ("stem", "ending"):
        part_probs = forms.groupBy(part).agg(
            ((F.sum("count") + 0.5) / total).alias(f"{part}_share")
        )
        scored_forms = lookup_join(scored_forms, materialize(part_probs), [part])
    word_prob = (
        col("count") / total + F.sum(col("stem_share") * col("ending_share"))
    ) / 2
    unigrams = scored_forms.groupBy("word", "count").agg(word_prob.alias("share"))
    return LanguageModel(materialize(unigrams), bigram_counts.dropna())


def correct_inflected(
    posts: DataFrame,
    model: LanguageModel,
    key_col: str = "post_id",
    text_col: str = "tweet_text",
) -> DataFrame:
    """Add ``corrected`` and ``n_corrected``. ``key_col`` must be unique, and null text stays null.

    Restores Turkish characters and omitted vowels, and fixes repeated or transposed final letters.
    Capitalisation, links, tags, mentions and out-of-vocabulary words are preserved.
    """
    tokens = materialize(
        explode_words_with_context(posts.select(key_col, text_col), text_col)
    )
    candidates = materialize(
        _generate_candidates(tokens.select("word").distinct(), model)
    )
    matched = lookup_join(tokens, candidates, ["word"]).filter(isnotnull("readings"))

    ambiguous = matched.filter(size("readings") > 1).select(
        "before", "word", "after", "readings"
    )
    best = materialize(
        _select_best_candidates(ambiguous.fillna("").distinct(), candidates, model)
    )
    resolved = lookup_join(
        matched.fillna("", ["before", "after"]), best, ["before", "word", "after"]
    )
    correction = coalesce("reading", col("readings")[0]["reading"])
    return replace_words(
        posts, resolved.withColumn("reading", correction), key_col, text_col
    )


def _generate_candidates(observed_words: DataFrame, model: LanguageModel) -> DataFrame:
    """Return candidate corrections (``readings``) for each ``word``, most likely first."""
    abbreviated = regexp_replace("reading", f"(?<=.)[{turkish.VOWELS}]", "")
    informal_variants = array(
        turkish.ascii_form("reading"),
        turkish.consonant_form("reading"),
        when(length(abbreviated) >= 3, abbreviated),
        regexp_replace("reading", "(.)$", "$1$1"),
        regexp_replace("reading", "(?<=.)(.)(.)$", "$2$1"),
    )
    spellings = transform(
        array_append(informal_variants, col("reading")), turkish.unstretch
    )
    candidates = model.words.withColumnRenamed("word", "reading")
    candidates = candidates.withColumn("word", explode(array_distinct(spellings)))
    odds = when(col("word") == col("reading"), 1.0).otherwise(_INFORMAL_SPELLING_ODDS)
    weight = (odds * col("share")).alias("weight")
    candidate = struct(weight, "reading", odds.alias("odds"), "share", "count")
    ranked_candidates = sort_array(collect_list(candidate), asc=False).alias("readings")
    return (
        candidates.join(observed_words, "word").groupBy("word").agg(ranked_candidates)
    )


def _select_best_candidates(
    contexts: DataFrame, candidates: DataFrame, model: LanguageModel
) -> DataFrame:
    """Select the best ``reading`` for each ``word``, given its neighbours' top candidates."""
    for side in ("before", "after"):
        neighbours = candidates.select("word", col("readings")[0]).toDF(
            side, f"_{side}"
        )
        contexts = lookup_join(contexts, neighbours, [side])
    exploded = contexts.select("*", inline("readings")).drop("readings")
    for side, join_keys in {
        "before": ("_other", "reading"),
        "after": ("reading", "_other"),
    }.items():
        with_neighbour = exploded.withColumn("_other", col(f"_{side}.reading"))
        exploded = lookup_join(
            with_neighbour, model.pairs.toDF(*join_keys, f"n_{side}"), join_keys
        )

    smoothed_before = coalesce("n_before", lit(0)) + _SMOOTHING * col("share")
    smoothed_after = coalesce("n_after", lit(0)) + _SMOOTHING * col("_after.share")
    next_word_prob = coalesce(smoothed_after / (col("count") + _SMOOTHING), lit(1.0))
    scored = exploded.withColumn("fit", col("odds") * smoothed_before * next_word_prob)
    return scored.groupBy("before", "word", "after").agg(
        best_candidate("fit").alias("reading")
    )
