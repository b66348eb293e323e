"""Score posts with detectors, which pair a classifier with the encoder it was trained on."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, get, posexplode

from postlens.functions.planning import nested_literal
from postlens.ml.encoders import Encoder
from postlens.ml.encodings import ENCODING, Classifier, margins, prediction, probability


@dataclass(frozen=True)
class Detector:
    """A model that scores how closely a post resembles posts from flagged accounts."""

    encoder: Encoder
    classifier: Classifier
    model_id: int = 1

    def __post_init__(self):
        if len(self.classifier.coefficients) != self.encoder.size:
            raise ValueError(
                f"model {self.model_id} has {len(self.classifier.coefficients)} coefficients,"
                f" but its encoder gives {self.encoder.size} features"
            )


def score(
    posts: DataFrame, detectors: Sequence[Detector], text: str = "tweet_text"
) -> DataFrame:
    """Return one row per post and detector, adding ``model_id, margin, probability, prediction``.

    Scores are null for posts that cannot be encoded. Labels are not required. Posts are read
    once and encoded once per distinct encoder.
    """
    detectors_by_encoder: dict[Encoder, list[Detector]] = {}
    for detector in detectors:
        detectors_by_encoder.setdefault(detector.encoder, []).append(detector)

    margin_cols = [f"_margins_{index}" for index in range(len(detectors_by_encoder))]
    for name, (encoder, group) in zip(margin_cols, detectors_by_encoder.items()):
        encoded = encoder.encode(posts, text)
        classifiers = [detector.classifier for detector in group]
        posts = encoded.withColumn(name, margins(encoded, classifiers)).drop(ENCODING)

    models = [
        {"id": detector.model_id, "threshold": detector.classifier.threshold}
        for group in detectors_by_encoder.values()
        for detector in group
    ]
    model = get(
        nested_literal(models, "array<struct<id: bigint, threshold: double>>"), "_index"
    )
    all_margins = concat(nested_literal([], "array<double>"), *margin_cols)
    scored = posts.select("*", posexplode(all_margins).alias("_index", "_margin"))
    scored = scored.withColumns({"model_id": model["id"], "margin": col("_margin")})
    return _with_prediction(scored, model["threshold"]).drop(
        "_index", "_margin", *margin_cols
    )


def score_encoded(examples: DataFrame, classifier: Classifier) -> DataFrame:
    """Add ``margin, probability, prediction`` to examples that are already encoded."""
    scored = examples.withColumn("margin", margins(examples, [classifier])[0])
    return _with_prediction(scored, classifier.threshold)


def _with_prediction(scored: DataFrame, threshold: Column | float) -> DataFrame:
    with_probability = scored.withColumn("probability", probability("margin"))
    return with_probability.withColumn(
        "prediction", prediction(col("probability"), threshold)
    )
