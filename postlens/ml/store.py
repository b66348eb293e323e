"""Save and load detectors as a Parquet table with one row per model.

Each row has ``model_id, encoder, threshold, intercept, coefficients``. Rows written by this module
also store the hyperparameters and all encoder options, so the path alone is enough to reproduce
training-time scoring.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, fields, replace
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.tuning import TrainValidationSplitModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from postlens.ml.detector import Detector, score
from postlens.ml.encoders import (
    Encoder,
    NormalizingEncoder,
    ProfileEncoder,
    StoredTransformer,
    StoredVectors,
    TokenEncoder,
    TransformerEncoder,
)
from postlens.ml.encodings import Classifier
from postlens.operators.normalization import Normalizer
from postlens.sources.filesystem import FileSystem
from postlens.sources.tables import create_small_table
from postlens.workspace import materialize, create_scratch_dir

# Models are sent to executors in the query plan. At 768 coefficients each, a page is under 1 MB.
MODELS_PER_PAGE = 128
# Subfolders of the model path that hold optional encoder artifacts.
ARTIFACT_FOLDERS = _LEXICON_FOLDER, _TRANSFORMER_FOLDER = "lexicon", "transformer"

_MODEL_SCHEMA = (
    "model_id bigint, encoder string, threshold double, intercept double,"
    " coefficients array<double>, reg_param double, max_iter int, encoder_options string"
)
_TRANSFORMER_SCHEMA = "tokenizer string, network binary, max_tokens int, size int"
_PLAIN_ENCODERS = {
    "cased": TokenEncoder(),
    "uncased": TokenEncoder(uncased=True),
    "dense": StoredVectors(),
    "profile": ProfileEncoder(),
    "transformer": TransformerEncoder(folder=""),
}


def save_detector(spark: SparkSession, detector: Detector, path: str) -> None:
    """Overwrite ``path`` with one detector, including any lexicon and stored transformer."""
    encoder = detector.encoder
    artifacts = _build_artifacts(spark, encoder)
    row = asdict(detector.classifier) | {
        "model_id": detector.model_id,
        "encoder": encoder.name,
        "encoder_options": json.dumps(_get_encoder_options(encoder)),
    }
    create_small_table(spark, [row], _MODEL_SCHEMA).write.mode("overwrite").parquet(
        path
    )
    for name, table in artifacts.items():
        table.write.parquet(f"{path}/{name}")


def iter_model_pages(
    spark: SparkSession,
    path: str,
    encoders: Sequence[str] | None = None,
    page_size: int = MODELS_PER_PAGE,
) -> Iterator[list[dict]]:
    """Yield pages of up to ``page_size`` saved model rows in ascending ``model_id`` order.

    The last page is always partial or empty. ``encoders`` filters models by encoder name.
    """
    remaining = models = _read_models(spark, path, encoders)
    while True:
        rows = remaining.orderBy("model_id").limit(page_size).collect()
        yield [row.asDict() for row in rows]
        if len(rows) < page_size:
            return
        remaining = models.filter(col("model_id") > rows[-1].model_id)


def classifier_from_row(row: dict) -> Classifier:
    """Build a classifier from a saved model row."""
    values = row | {"coefficients": tuple(row["coefficients"])}
    return Classifier(
        **{field.name: values.get(field.name) for field in fields(Classifier)}
    )


def iter_detector_pages(
    spark: SparkSession,
    path: str,
    encoders: Sequence[str] | None = None,
    custom: Sequence[Encoder] = (),
    page_size: int = MODELS_PER_PAGE,
) -> Iterator[list[Detector]]:
    """Yield each page from `iter_model_pages` as a list of detectors.

    Code is not serialised with a model, so any custom encoder used in training must be passed
    again in ``custom``.
    """
    for rows in iter_model_pages(spark, path, encoders, page_size):
        yield [_detector_from_row(spark, path, row, custom) for row in rows]


def load_detector(
    spark: SparkSession, path: str, custom: Sequence[Encoder] = ()
) -> Detector:
    """Load a single detector written by `save_detector`."""
    detectors = next(iter_detector_pages(spark, path, custom=custom, page_size=2))
    if len(detectors) != 1:
        raise ValueError(f"expected exactly one model at {path}")
    return detectors[0]


def snapshot_models(
    spark: SparkSession, path: str, encoders: Sequence[str] | None = None
) -> str:
    """Copy saved models to a scratch path so that later training runs cannot overwrite them."""
    snapshot_path = f"{create_scratch_dir(spark, 'models')}/models"
    _read_models(spark, path, encoders).write.parquet(snapshot_path)
    for name in ARTIFACT_FOLDERS:
        if FileSystem(spark, path).exists(f"{path}/{name}"):
            spark.read.parquet(f"{path}/{name}").write.parquet(
                f"{snapshot_path}/{name}"
            )
    return snapshot_path


def load_mllib_classifier(path: str) -> Classifier:
    """Load the best logistic regression model from a saved ``TrainValidationSplitModel``."""
    best_model = TrainValidationSplitModel.load(path).bestModel
    if isinstance(best_model, PipelineModel):
        if len(best_model.stages) != 1:
            raise ValueError(
                "a pipeline that transforms its features cannot be imported"
            )
        best_model = best_model.stages[0]
    coefficients = tuple(best_model.coefficients.toArray().tolist())
    hyperparams = (
        best_model.getThreshold(),
        best_model.getRegParam(),
        best_model.getMaxIter(),
    )
    return Classifier(best_model.intercept, coefficients, *hyperparams)


def score_with_saved_models(
    posts: DataFrame,
    path: str,
    encoders: Sequence[str] | None = None,
    text_col: str = "tweet_text",
    custom: Sequence[Encoder] = (),
    page_size: int = MODELS_PER_PAGE,
) -> DataFrame:
    """Score posts with every saved model, using the encoder that each was saved with.

    Pages are scored sequentially and the results of full pages are materialised to shared storage,
    so only one page of models is held in memory at a time.
    """
    page_scores = []
    for page in iter_detector_pages(
        posts.sparkSession, path, encoders, custom, page_size
    ):
        scored = score(posts, page, text_col)
        page_scores.append(materialize(scored) if len(page) == page_size else scored)
    return reduce(lambda acc, df: acc.union(df), page_scores)


def _read_models(
    spark: SparkSession, path: str, encoders: Sequence[str] | None
) -> DataFrame:
    models = spark.read.parquet(path)
    return models if encoders is None else models.filter(col("encoder").isin(*encoders))


def _detector_from_row(
    spark: SparkSession, path: str, row: dict, custom: Sequence[Encoder]
) -> Detector:
    def build_encoder(name: str, options: dict) -> Encoder:
        for encoder in custom:
            if encoder.name == name:
                return encoder
        if name == NormalizingEncoder.name:
            inner = build_encoder(**options.pop("inner"))
            has_lexicon = options.pop("lexicon")
            lexicon = (
                spark.read.parquet(f"{path}/{_LEXICON_FOLDER}") if has_lexicon else None
            )
            return NormalizingEncoder(Normalizer(lexicon=lexicon, **options), inner)
        if name == StoredTransformer.name:
            artifact = (
                spark.read.parquet(f"{path}/{_TRANSFORMER_FOLDER}").first().asDict()
            )
            return StoredTransformer(
                **artifact | {"network": bytes(artifact["network"])}
            )
        if name not in _PLAIN_ENCODERS:
            raise ValueError(
                f"model {row['model_id']} needs the custom encoder {name!r}"
            )
        return replace(_PLAIN_ENCODERS[name], **options)

    encoder = build_encoder(
        row["encoder"], json.loads(row.get("encoder_options") or "{}")
    )
    return Detector(encoder, classifier_from_row(row), row["model_id"])


def _build_artifacts(spark: SparkSession, encoder: Encoder) -> dict[str, DataFrame]:
    if isinstance(encoder, StoredTransformer):
        artifact = spark.createDataFrame([asdict(encoder)], _TRANSFORMER_SCHEMA)
        return {_TRANSFORMER_FOLDER: artifact}
    if not isinstance(encoder, NormalizingEncoder):
        return {}
    artifacts = _build_artifacts(spark, encoder.inner)
    lexicon = encoder.normalizer.lexicon
    if lexicon is not None:
        # Materialise the lexicon first: its source may be the path about to be overwritten.
        artifacts[_LEXICON_FOLDER] = materialize(lexicon.select("variant", "standard"))
    return artifacts


def _get_encoder_options(encoder: Encoder) -> dict:
    if isinstance(encoder, NormalizingEncoder):
        normalizer = encoder.normalizer
        inner = encoder.inner
        options = {
            field.name: getattr(normalizer, field.name) for field in fields(normalizer)
        }
        return options | {
            "lexicon": normalizer.lexicon is not None,
            "inner": {"name": inner.name, "options": _get_encoder_options(inner)},
        }
    if encoder.name not in _PLAIN_ENCODERS:
        return {}
    if type(encoder) is not type(_PLAIN_ENCODERS[encoder.name]):
        raise ValueError(f"the name {encoder.name!r} belongs to a built-in encoder")
    return asdict(encoder)
