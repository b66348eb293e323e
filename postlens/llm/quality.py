"""Document quality scoring with a calibrated network over pooled random-indexing word vectors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm import arrays
from postlens.llm.examples import MAX_EXAMPLES, labelled_sample
from postlens.llm.network import Network, calibrate, fit_network
from postlens.llm.runtime import map_column, prepare_workers, sanitize_utf8
from postlens.llm.word_vectors import WordVectors, learn_word_vectors

_CALIBRATION_SPLIT_MODULUS = 5


@dataclass(frozen=True)
class QualityModel:
    """A fixed-size classifier (about 8 MB) whose only input is the document text."""

    vectors: WordVectors
    network: Network

    def predict(self, texts: pa.Array) -> np.ndarray:
        return self.network.probabilities(self.vectors.pool(texts))


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    hidden_size: int = 48,
    steps: int = 4000,
    seed: int = 0,
) -> QualityModel:
    """Learn word vectors from all ``documents`` and train the network on the labelled subset.

    At most ``max_examples`` labelled documents are pooled on the executors and collected. Of these,
    80% are used for training and 20% are held out for temperature scaling. Null labels are ignored.
    With no training examples, every text scores 0.5.
    """
    vectors = learn_word_vectors(documents, seed=seed)

    def pool(texts: pa.Array) -> pa.Array:
        return arrays.matrix_rows(vectors.pool(texts))

    examples = labelled_sample(documents, labels, [label], max_examples, seed)
    pooled = examples.select(
        "draw", label, map_column("text", pool, "array<float>").alias("row")
    )
    table = pooled.orderBy("draw").limit(max_examples).toArrow()
    features = arrays.flatten(table["row"].combine_chunks())[0].reshape(
        -1, vectors.pooled_size
    )
    target = table[label].to_numpy()
    is_holdout = np.arange(1, len(target) + 1) % _CALIBRATION_SPLIT_MODULUS == 0
    network = fit_network(
        features[~is_holdout], target[~is_holdout], hidden_size, steps, seed
    )
    return QualityModel(
        vectors, calibrate(network, features[is_holdout], target[is_holdout])
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability its full text is high quality.

    Null, empty and blank texts all get the score of a zero vector. Null and duplicate ids pass
    through, and other columns are ignored.
    """
    return documents.select(
        "doc_id", _build_score_column(documents, model).alias("score")
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged and without a shuffle."""
    return documents.filter(_build_score_column(documents, model) >= threshold)


def _build_score_column(documents: DataFrame, model: QualityModel) -> Column:
    prepare_workers(documents.sparkSession)

    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(model.predict(texts))

    return map_column(sanitize_utf8("text"), predict, "double")
