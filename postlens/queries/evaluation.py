"""Queries that evaluate the saved classifiers on the stored embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from postlens.ml import metrics
from postlens.ml.encoders import StoredVectors
from postlens.ml.store import score_with_saved_models
from postlens.plans.scoring import export_roc_curves
from postlens.queries import sql_terms as terms
from postlens.sources.tables import read_table, table_path
from postlens.workspace import new_folder_path

_BY_MODEL = ["model_id"]
_ALL_MODEL_SCORES_SQL = f"""
    (SELECT model_id FROM saved_models WHERE encoder = 'dense')
    LEFT JOIN {terms.SCORED_VECTORS} USING (model_id)"""


def predict_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's probability and predicted label for every valid embedding."""
    return _score_vectors(spark, data_dir).select(
        "model_id", "vector_id", "probability", "prediction"
    )


PREDICT_LABEL_SQL = f"""
    SELECT model_id, vector_id, probability, prediction FROM {terms.SCORED_VECTORS}"""


def metric_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    return metrics.exact_auc(
        _score_vectors_with_placeholders(spark, data_dir), _BY_MODEL
    )


METRIC_AUC_SQL = f"""
    WITH ranked AS (
        SELECT model_id, label, rank() OVER (PARTITION BY model_id ORDER BY margin)
               + (count(*) OVER (PARTITION BY model_id, margin) - 1) / 2 AS place
        FROM {_ALL_MODEL_SCORES_SQL})
    SELECT model_id, count(*) FILTER (label = 1) AS n_pos, count(*) FILTER (label = 0) AS n_neg,
           (sum(place * label) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * n_neg, 0) AS auc
    FROM ranked GROUP BY model_id"""


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC to within 0.0015, without sorting the scores."""
    estimates = metrics.estimate_auc(
        _score_vectors_with_placeholders(spark, data_dir), _BY_MODEL
    )
    return estimates.withColumnRenamed("auc", "auc_estimate")


def metric_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix and accuracy at its saved threshold."""
    report = metrics.classification_report(
        _score_vectors_with_placeholders(spark, data_dir), _BY_MODEL
    )
    return report.select("model_id", "tp", "fp", "tn", "fn", "accuracy")


METRIC_ACCURACY_SQL = f"""
    SELECT model_id,
           count(*) FILTER (prediction = 1 AND label = 1) AS tp,
           count(*) FILTER (prediction = 1 AND label = 0) AS fp,
           count(*) FILTER (prediction = 0 AND label = 0) AS tn,
           count(*) FILTER (prediction = 0 AND label = 1) AS fn,
           avg((prediction = label)::INT) AS accuracy
    FROM {_ALL_MODEL_SCORES_SQL} GROUP BY ALL"""


def metric_weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class F1 scores and their mean weighted by class size."""
    report = metrics.classification_report(
        _score_vectors_with_placeholders(spark, data_dir), _BY_MODEL
    )
    return report.select("model_id", "f1_pos", "f1_neg", "weighted_f1")


METRIC_WEIGHTED_F1_SQL = f"""
    SELECT model_id, coalesce(2 * tp / nullif((tp + fn) + (tp + fp), 0), 0) AS f1_pos,
           coalesce(2 * tn / nullif((tn + fp) + (tn + fn), 0), 0) AS f1_neg,
           (f1_pos * (tp + fn) + f1_neg * (tn + fp)) / nullif(tp + fn + tn + fp, 0) AS weighted_f1
    FROM ({METRIC_ACCURACY_SQL})"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three candidate thresholds for each model, since AUC is threshold-independent."""
    return metrics.threshold_sweep(
        _score_vectors_with_placeholders(spark, data_dir), _BY_MODEL
    )


THRESHOLD_SWEEP_SQL = f"""
    WITH judged AS (
        SELECT *, (probability > threshold)::INT AS flagged
        FROM (SELECT *, unnest([0.5, 0.7, 0.9]::DOUBLE[]) AS threshold FROM {_ALL_MODEL_SCORES_SQL}))
    SELECT model_id, threshold, count(*) FILTER (flagged = 1) AS n_flagged,
           avg(label) FILTER (flagged = 1) AS precision, avg(flagged) FILTER (label = 1) AS recall,
           avg((flagged = label)::INT) AS accuracy,
           row_number() OVER (
               PARTITION BY model_id ORDER BY count(*) FILTER (flagged = label) DESC, threshold
           ) = 1 AS is_best
    FROM judged GROUP BY model_id, threshold"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC curve, with a point for every distinct score."""
    return metrics.roc_curve(_score_vectors(spark, data_dir), _BY_MODEL)


_ROC_CURVE_TEMPLATE = f"""
    WITH steps AS (
        SELECT model_id, {{score}} AS score, sum(label) AS pos, sum(1 - label) AS neg
        FROM {terms.SCORED_VECTORS} GROUP BY ALL),
    points AS (
        SELECT model_id, row_number() OVER falling AS point, score,
               sum(neg) OVER falling / sum(neg) OVER whole AS fpr,
               sum(pos) OVER falling / sum(pos) OVER whole AS tpr
        FROM steps
        WINDOW whole AS (PARTITION BY model_id), falling AS (whole ORDER BY score DESC)
        QUALIFY sum(pos) OVER whole > 0 AND sum(neg) OVER whole > 0)
    SELECT * FROM points
    UNION ALL SELECT model_id, 0, NULL, 0, 0 FROM points GROUP BY model_id
    UNION ALL SELECT model_id, max(point) + 1, NULL, 1, 1 FROM points GROUP BY model_id"""

ROC_CURVE_SQL = (
    f"SELECT * EXCLUDE (score) FROM ({_ROC_CURVE_TEMPLATE.format(score='margin')})"
)


def roc_curve_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's binned ROC curve, with at most 1002 points regardless of input size."""
    return metrics.binned_roc_curve(_score_vectors(spark, data_dir), _BY_MODEL)


ROC_CURVE_BINNED_SQL = f"""
    SELECT model_id, point, score AS bin, fpr, tpr
    FROM ({_ROC_CURVE_TEMPLATE.format(score="least(floor(1000 * probability), 999)::INT")})"""


def roc_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each model's binned ROC curve as one line of coordinates, and return those lines."""
    return export_roc_curves(
        _score_vectors(spark, data_dir), new_folder_path(spark, "roc")
    )


ROC_EXPORT_SQL = f"""
    SELECT model_id, string_agg(
        '(' || regexp_replace(printf('%.4f', fpr), '0{{1,3}}$', '')
        || ',' || regexp_replace(printf('%.4f', tpr), '0{{1,3}}$', '') || ')',
        '' ORDER BY point) AS curve
    FROM ({ROC_CURVE_BINNED_SQL}) GROUP BY model_id"""


def _score_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors = read_table(spark, data_dir, "post_vectors", spread=True)
    scored = score_with_saved_models(
        vectors, table_path(data_dir, "saved_models"), [StoredVectors.name]
    )
    return scored.filter(isnotnull("margin"))


def _score_vectors_with_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the vectors, adding an unlabelled row per model so models without scores appear too."""
    models = read_table(spark, data_dir, "saved_models")
    model_ids = models.filter(col("encoder") == StoredVectors.name).select("model_id")
    return _score_vectors(spark, data_dir).unionByName(
        model_ids, allowMissingColumns=True
    )
