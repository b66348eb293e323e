"""Toxicity classifier chain: one linear model per category, with prior predictions as features."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, count, explode, lit, sqrt, when

from postlens.llm import arrays
from postlens.llm.examples import MAX_EXAMPLES, labelled_sample
from postlens.llm.linear import SparseRows, fit_logistic
from postlens.llm.runtime import map_batches, map_column, prepare_workers, sanitize_utf8
from postlens.llm.words import tokenize_normalized
from postlens.workspace import store

# Keywords that indicate the category of a text already known to be toxic.
CATEGORY_KEYWORDS = {
    "threat": ("kill", "lynch", "murder", "shoot", "stab", "strangle"),
    "obscenity": ("asshole", "bastard", "bitch", "fuck", "fucking", "shit"),
    "insult": ("dumb", "fool", "idiot", "imbecile", "loser", "moron", "stupid"),
    "contempt": (
        "disgusting",
        "filth",
        "scum",
        "subhuman",
        "trash",
        "vermin",
        "worthless",
    ),
}

_STEM_LENGTHS = (4, 6)
_MIN_POSITIVES = 2
_MIN_Z_SCORE = 3.5
_MIN_ODDS_RATIO = np.e


@dataclass(frozen=True)
class TermCounts:
    """Per-text counts of the distinct words matching each term, and of all distinct words."""

    counts: SparseRows
    n_words: np.ndarray

    def subset(self, mask: np.ndarray) -> "TermCounts":
        return TermCounts(self.counts.subset(mask), self.n_words[mask])


@dataclass(frozen=True)
class LikelihoodRatioFeaturizer:
    """Converts term counts to Poisson log-likelihood ratios that account for text length.

    In negative examples, a term's expected count is ``usual_rates`` per word plus ``floor`` per
    text; positive examples have ``added`` extra occurrences. A stem shared with benign words thus
    carries little weight in a long text, while padding cannot dilute a word that is never benign.
    """

    usual_rates: np.ndarray
    added: np.ndarray
    floor: float

    def of(self, terms: TermCounts) -> SparseRows:
        counts = terms.counts
        expected = (
            self.usual_rates[counts.columns] * terms.n_words[counts.rows] + self.floor
        )
        return counts.with_values(
            counts.values * np.log1p(self.added[counts.columns] / expected)
        )


@dataclass(frozen=True)
class ChainStage:
    """Logistic regression over term features and the probabilities from previous stages."""

    evidence: LikelihoodRatioFeaturizer
    term_weights: np.ndarray
    chain_weights: np.ndarray
    intercept: float

    def predict(self, terms: TermCounts, prev_probs: np.ndarray) -> np.ndarray:
        term_logits = self.evidence.of(terms).dot(self.term_weights)
        return arrays.sigmoid(
            term_logits + prev_probs @ self.chain_weights + self.intercept
        )


@dataclass(frozen=True)
class ToxicityChain:
    """Fitted chain: ``links[i]`` predicts ``categories[i]`` from the sorted hashes in ``terms``."""

    categories: tuple[str, ...]
    terms: np.ndarray
    links: tuple[ChainStage, ...]

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per category."""
        term_counts = _count_known_terms(texts, self.terms)
        probabilities = np.zeros((len(texts), len(self.links)))
        for i, stage in enumerate(self.links):
            probabilities[:, i] = stage.predict(term_counts, probabilities[:, :i])
        return probabilities


def train_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    cues: Mapping[str, Sequence[str]] | None = None,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = 4096,
    folds: int = 5,
    seed: int = 0,
) -> ToxicityChain:
    """Fit a chain on the 0/1 ``categories`` columns of ``labels``; the last is the overall label.

    ``cues`` maps additional, weakly labelled categories to keywords. These are prepended to the
    chain: an example is positive if its overall label is positive and it contains a keyword.

    Spark counts terms (words and their stems) in at most ``max_examples`` labelled documents and
    selects the ``max_terms`` most discriminative. Only those features are collected to the driver.
    Each stage is trained on out-of-fold probabilities from previous stages, so its weights reflect
    their accuracy on unseen text. A category without positive examples gets a probability near 0.
    """
    prepare_workers(documents.sparkSession)
    examples = labelled_sample(documents, labels, categories, max_examples, seed)
    weak_labels = {
        name: _derive_keyword_label(categories[-1], keywords)
        for name, keywords in (cues or {}).items()
    }
    label_cols = (*weak_labels, *categories)
    examples = store(examples.withColumns(weak_labels), "examples")
    selected_terms = _select_discriminative_terms(examples, label_cols, max_terms)

    vectorized = _vectorize_examples(examples, label_cols, selected_terms)
    table = vectorized.orderBy("draw").limit(max_examples).toArrow()
    columns, offsets = arrays.flatten(table["_columns"].combine_chunks())
    counts, _ = arrays.flatten(table["_counts"].combine_chunks())
    matrix = SparseRows(
        arrays.offsets_to_parent_indices(offsets),
        columns,
        counts,
        (len(table), len(selected_terms)),
    )
    term_counts = TermCounts(matrix, table["_n_words"].to_numpy())
    targets = np.column_stack([table[name].to_numpy() for name in label_cols])
    return ToxicityChain(
        label_cols, selected_terms, fit_chain_stages(term_counts, targets, folds)
    )


def score_toxicity(
    documents: DataFrame, chain: ToxicityChain, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, the overall ``score``, ``is_toxic`` and ``category_scores`` for each row.

    Texts are not truncated. A null or empty text scores the same as one with no discriminative
    terms. Null and duplicate ids pass through, and other columns are ignored.
    """
    scored = documents.select(
        "doc_id", _predict_probabilities(documents, chain).alias("category_scores")
    )
    score = col("category_scores")[chain.categories[-1]]
    return scored.select(
        "doc_id",
        score.alias("score"),
        (score >= threshold).alias("is_toxic"),
        "category_scores",
    )


def drop_toxic(
    documents: DataFrame, chain: ToxicityChain, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that `score_toxicity` does not flag, unchanged and without a shuffle."""
    return documents.filter(
        _predict_probabilities(documents, chain)[chain.categories[-1]] < threshold
    )


def fit_chain_stages(
    terms: TermCounts, targets: np.ndarray, folds: int
) -> tuple[ChainStage, ...]:
    """Fit one stage per ``targets`` column, using previous stages' out-of-fold predictions."""
    fold_ids = np.arange(len(targets)) % folds
    oof_probs = np.zeros(targets.shape)
    stages = []
    for i, target in enumerate(targets.T):
        prev_probs = oof_probs[:, :i]
        stages.append(_fit_chain_stage(terms, prev_probs, target))
        for fold in range(folds if i < targets.shape[1] - 1 else 0):
            holdout = fold_ids == fold
            stage = _fit_chain_stage(
                terms.subset(~holdout), prev_probs[~holdout], target[~holdout]
            )
            oof_probs[holdout, i] = stage.predict(
                terms.subset(holdout), prev_probs[holdout]
            )
    return tuple(stages)


def _fit_chain_stage(
    terms: TermCounts, prev_probs: np.ndarray, target: np.ndarray
) -> ChainStage:
    featurizer = _fit_featurizer(terms, target)
    if not target.any():
        zero_weights = np.zeros(len(featurizer.added)), np.zeros(prev_probs.shape[1])
        return ChainStage(featurizer, *zero_weights, -np.log(len(target) + 100))
    return ChainStage(
        featurizer, *fit_logistic(featurizer.of(terms), prev_probs, target)
    )


def _fit_featurizer(terms: TermCounts, target: np.ndarray) -> LikelihoodRatioFeaturizer:
    """Fit the featurizer, zeroing out terms with no significant positive association.

    Otherwise thousands of small spurious weights would accumulate in long texts.
    """
    n_positive, negative = target.sum(), 1 - target
    if not n_positive:
        return LikelihoodRatioFeaturizer(*np.zeros((2, terms.counts.shape[1])), floor=1)
    presence = terms.counts.with_values(np.sign(terms.counts.values))
    positives = presence.column_sums(target)
    totals = presence.column_sums(np.ones(len(target)))
    base_rate = n_positive / (len(target) + 1)
    odds_ratios = _odds_ratio(positives, totals, base_rate)
    z_scores = (positives - totals * base_rate) / np.sqrt(
        np.maximum(totals, 1) * base_rate * (1 - base_rate)
    )
    significant = (
        (positives >= _MIN_POSITIVES)
        & (z_scores >= _MIN_Z_SCORE)
        & (odds_ratios >= _MIN_ODDS_RATIO)
    )
    background_rates = terms.counts.column_sums(negative) / max(
        terms.n_words @ negative, 1
    )
    return LikelihoodRatioFeaturizer(
        background_rates,
        significant * positives / n_positive,
        1 / max(negative.sum(), 1),
    )


def _odds_ratio(positives, totals, base_rate: float):
    """Compute a term's smoothed odds ratio against the base rate, from count arrays or columns."""
    return (
        (positives + base_rate)
        / (totals - positives + 1 - base_rate)
        * (1 - base_rate)
        / base_rate
    )


def _select_discriminative_terms(
    examples: DataFrame, categories: Sequence[str], max_terms: int
) -> np.ndarray:
    """Return the sorted hashes of the terms most over-represented in any category."""
    n_examples, *n_positives = examples.agg(count("*"), *map(F.sum, categories)).first()
    terms = map_column("text", _distinct_terms, "array<bigint>")
    counts = (
        examples.select(explode(terms).alias("term"), *categories)
        .groupBy("term")
        .agg(
            count("*").alias("_total"),
            *[F.sum(name).alias(name) for name in categories],
        )
    )

    def z_score(name: str, base_rate: float) -> Column:
        positives = col(name)
        expected = col("_total") * base_rate
        odds_ratio = _odds_ratio(positives, col("_total"), base_rate)
        is_candidate = (positives >= _MIN_POSITIVES) & (odds_ratio >= _MIN_ODDS_RATIO)
        return when(
            is_candidate, (positives - expected) / sqrt(expected * (1 - base_rate))
        )

    base_rates = {
        name: n / (n_examples + 1) for name, n in zip(categories, n_positives) if n
    }
    max_z_score = array_max(
        array(lit(0.0), *map(z_score, base_rates, base_rates.values()))
    )
    top_terms = (
        counts.filter(max_z_score >= _MIN_Z_SCORE)
        .orderBy(max_z_score.desc(), "term")
        .limit(max_terms)
    )
    return np.array(
        sorted(row.term for row in top_terms.select("term").collect()), np.int64
    )


def _term_hashes(vocabulary: pa.Array) -> np.ndarray:
    """Hash each word and its fixed-length prefixes, which act as stems shared by inflections."""
    hashes = [arrays.hash_strings(vocabulary)]
    for stem_length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(vocabulary, 0, stem_length).dictionary_encode()
        hashes.append(arrays.hash_strings(stems.dictionary)[stems.indices.to_numpy()])
    return np.column_stack(hashes).view(np.int64)


def _distinct_terms(texts: pa.Array) -> pa.Array:
    words = tokenize_normalized(texts)
    hashes = _term_hashes(words.vocabulary)
    distinct = [np.unique(hashes[codes]) for codes in words.by_text(words.codes)]
    return pa.array(distinct, pa.list_(pa.int64()))


def _count_known_terms(texts: pa.Array, terms: np.ndarray) -> TermCounts:
    """Count each text's distinct words per term. A word equal to its stem counts only once."""
    words = tokenize_normalized(texts)
    hashes = np.sort(_term_hashes(words.vocabulary))
    columns = arrays.find_sorted(terms, hashes.ravel()).reshape(hashes.shape)
    columns[:, 1:][hashes[:, 1:] == hashes[:, :-1]] = -1
    shape = (len(texts), len(hashes))
    word_counts = SparseRows.counting(
        arrays.offsets_to_parent_indices(words.offsets), words.codes, shape
    )
    is_known = (columns.max(axis=1) >= 0)[word_counts.columns]
    rows = word_counts.rows[is_known].repeat(hashes.shape[1])
    term_ids = columns[word_counts.columns[is_known]].ravel()
    counts = SparseRows.counting(
        rows[term_ids >= 0], term_ids[term_ids >= 0], (len(texts), len(terms))
    )
    return TermCounts(counts, np.bincount(word_counts.rows, minlength=len(texts)))


def _vectorize_examples(
    examples: DataFrame, categories: Sequence[str], terms: np.ndarray
) -> DataFrame:
    """Replace each example's text with its sparse term counts from `_count_known_terms`."""

    def vectorize_batch(batch: pa.RecordBatch) -> dict:
        term_counts = _count_known_terms(batch["text"], terms)
        offsets = term_counts.counts.rows.searchsorted(np.arange(batch.num_rows + 1))
        return {name: batch[name] for name in ("draw", *categories)} | {
            "_n_words": term_counts.n_words,
            "_columns": arrays.as_lists(
                term_counts.counts.columns.astype(np.int32), offsets
            ),
            "_counts": arrays.as_lists(
                term_counts.counts.values.astype(np.int32), offsets
            ),
        }

    label_fields = ", ".join(f"`{name}` int" for name in categories)
    schema = f"draw long, {label_fields}, _n_words long, _columns array<int>, _counts array<int>"
    return map_batches(examples, vectorize_batch, schema)


def _predict_probabilities(documents: DataFrame, chain: ToxicityChain) -> Column:
    prepare_workers(documents.sparkSession)

    def predict(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            list(chain.predict(texts).T), chain.categories
        )

    fields = ", ".join(f"`{name}`: double" for name in chain.categories)
    return map_column(sanitize_utf8("text"), predict, f"struct<{fields}>")


def _derive_keyword_label(label_col: str, keywords: Sequence[str]) -> Column:
    alternatives = "|".join(rf"\Q{keyword}\E" for keyword in keywords)
    has_keyword = col("text").rlike(rf"(?iU)\b(?:{alternatives})\b")
    return ((col(label_col) == 1) & has_keyword).cast("int")
