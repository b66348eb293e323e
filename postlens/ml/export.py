"""Export saved detectors as MLlib models that any Spark application can load without postlens.

Each export is a ``TrainValidationSplitModel`` whose best model is a pipeline with a single logistic
regression on ``features``. Its ``encoder`` subfolder is a single-row Parquet table describing how
those features are computed.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.linalg import Vectors
from pyspark.ml.tuning import TrainValidationSplitModel
from pyspark.sql import SparkSession

from postlens.ml import store
from postlens.ml.encodings import Classifier
from postlens.sources.filesystem import FileSystem, require_separate_paths
from postlens.sources.tables import create_small_table
from postlens.workspace import map_concurrently

ENCODER_FOLDER = "encoder"

_SETTINGS_SCHEMA = "model_id bigint, encoder string, encoder_options string"


def export_model(spark: SparkSession, model_path: str, target: str) -> list[str]:
    """Export each saved model to MLlib, overwriting ``<target>/<model_id>``, and return the paths.

    Any lexicon or transformer saved with the models is copied into each export.
    """
    require_separate_paths(spark, model_path, target)
    fs = FileSystem(spark, model_path)
    artifacts = [
        name for name in store.ARTIFACT_FOLDERS if fs.exists(f"{model_path}/{name}")
    ]

    def export_row(row: dict) -> str:
        path = f"{target}/{row['model_id']}"
        as_tuned_model(store.classifier_from_row(row)).write().overwrite().save(path)
        create_small_table(spark, [row], _SETTINGS_SCHEMA).write.parquet(
            f"{path}/{ENCODER_FOLDER}"
        )
        for name in artifacts:
            table = spark.read.parquet(f"{model_path}/{name}")
            table.write.parquet(f"{path}/{ENCODER_FOLDER}/{name}")
        return path

    pages = store.iter_model_pages(spark, model_path)
    return [
        path for page in pages for path in map_concurrently(spark, export_row, page)
    ]


def as_tuned_model(classifier: Classifier) -> TrainValidationSplitModel:
    """Wrap a classifier as the best model of a single-entry grid, without validation metrics."""
    estimator = LogisticRegression()
    # MLlib has no public API for building a model from its coefficients.
    model = LogisticRegressionModel(
        LogisticRegressionModel._new_java_obj(
            "org.apache.spark.ml.classification.LogisticRegressionModel",
            estimator.uid,
            Vectors.dense(classifier.coefficients),
            float(classifier.intercept),
        )
    )
    params = {
        estimator.threshold: classifier.threshold,
        estimator.regParam: classifier.reg_param,
        estimator.maxIter: classifier.max_iter,
    }
    param_map = {param: value for param, value in params.items() if value is not None}
    tuned_model = TrainValidationSplitModel(PipelineModel([model.copy(param_map)]))
    tuned_model.set(tuned_model.estimator, Pipeline(stages=[estimator]))
    tuned_model.set(tuned_model.estimatorParamMaps, [param_map])
    tuned_model.set(tuned_model.evaluator, BinaryClassificationEvaluator())
    return tuned_model
