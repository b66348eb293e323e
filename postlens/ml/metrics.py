"""Classification metrics computed as aggregations over scored posts.

Each function returns one result per group of the ``by`` columns, so many models or splits can be
evaluated in one scan. Unlabelled rows are not counted, but their groups remain in the result.
Undefined metrics are null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    floor,
    isnotnull,
    least,
    lit,
    percentile_approx,
    row_number,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from postlens.defaults import THRESHOLDS
from postlens.functions.planning import nested_literal
from postlens.ml.encodings import prediction
from postlens.operators.ordering import with_running_totals
from postlens.schemas import FLAGGED, VERIFIED
from postlens.workspace import materialize

ROC_BINS = 1000


def classification_report(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the confusion matrix and derived metrics from ``label`` and ``prediction``.

    The columns are ``tp, fp, tn, fn, accuracy, precision, recall, f1_pos, f1_neg, weighted_f1``.
    """

    def count_outcome(predicted: int, label: int) -> Column:
        return count_if((col("prediction") == predicted) & (col("label") == label))

    confusion_counts = scored.groupBy(*by).agg(
        count_outcome(FLAGGED, FLAGGED).alias("tp"),
        count_outcome(FLAGGED, VERIFIED).alias("fp"),
        count_outcome(VERIFIED, VERIFIED).alias("tn"),
        count_outcome(VERIFIED, FLAGGED).alias("fn"),
    )
    metrics = confusion_counts.selectExpr(
        "*",
        "try_divide(tp + tn, tp + fp + tn + fn) AS accuracy",
        "try_divide(tp, tp + fp) AS precision",
        "try_divide(tp, tp + fn) AS recall",
        "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0) AS f1_pos",
        "coalesce(try_divide(2 * tn, 2 * tn + fp + fn), 0) AS f1_neg",
    )
    return metrics.selectExpr(
        "*",
        "try_divide(f1_pos * (tp + fn) + f1_neg * (tn + fp), tp + fp + tn + fn) AS weighted_f1",
    )


def threshold_sweep(
    scored: DataFrame, by: Sequence[str] = (), thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Compute precision, recall and accuracy at each ``probability`` threshold.

    ``is_best`` marks the threshold with the highest accuracy. Ties go to the lowest threshold.
    """
    exploded = scored.withColumn("threshold", explode(lit(list(thresholds))))
    predictions = exploded.withColumn(
        "prediction", prediction(col("probability"), col("threshold"))
    )
    rank_window = Window.partitionBy(*by).orderBy(
        desc(col("tp") + col("tn")), "threshold"
    )
    return classification_report(predictions, [*by, "threshold"]).select(
        *by,
        "threshold",
        (col("tp") + col("fp")).alias("n_flagged"),
        "precision",
        "recall",
        "accuracy",
        (row_number().over(rank_window) == 1).alias("is_best"),
    )


def exact_auc(
    scored: DataFrame, by: Sequence[str] = (), score: str = "margin"
) -> DataFrame:
    """Compute the exact ROC AUC as ``n_pos, n_neg, auc``. Tied pairs count as half."""
    counts = materialize(_label_counts(scored, by, score))
    return _compute_auc(with_running_totals(counts, by, [-col(score)], ["pos"]), by)


def estimate_auc(
    scored: DataFrame,
    by: Sequence[str] = (),
    score: str = "margin",
    quantiles: int = 1000,
) -> DataFrame:
    """Approximate `exact_auc` to within ``1.5 / quantiles`` in one scan, shuffling only sketches.

    Each class is summarised by evenly spaced quantiles of its scores. Unlike fixed-width bins,
    quantiles preserve the error bound even when the scores are tightly clustered.
    """
    midpoints = nested_literal(
        [(index + 0.5) / quantiles for index in range(quantiles)], "array<double>"
    )
    class_quantiles = scored.groupBy(*by, "label").agg(
        count("*").alias("n"),
        percentile_approx(score, midpoints, 5 * quantiles).alias(score),
    )
    points = class_quantiles.withColumn(score, explode_outer(score))

    def sum_weights(label: int) -> Column:
        return F.sum(when(col("label") == label, col("n")).otherwise(0))

    counts = points.groupBy(*by, score).agg(
        sum_weights(FLAGGED).alias("pos"), sum_weights(VERIFIED).alias("neg")
    )
    running_window = Window.partitionBy(*by).orderBy(desc(score))
    aucs = _compute_auc(
        counts.withColumn("pos_running", F.sum("pos").over(running_window)), by
    )
    # Each quantile was weighted by its full class size, so scale the counts back down.
    class_sizes = {name: expr(f"{name} div {quantiles}") for name in ("n_pos", "n_neg")}
    return aucs.withColumns(class_sizes)


def roc_curve(
    scored: DataFrame, by: Sequence[str] = (), score: str = "margin"
) -> DataFrame:
    """Return ``point, fpr, tpr`` per distinct score, descending, between (0, 0) and (1, 1).

    Groups that are missing a class produce no rows.
    """
    counts = _label_counts(_filter_labelled(scored), by, score).withColumn(
        "step", lit(1)
    )
    running_totals = with_running_totals(
        materialize(counts), by, [-col(score)], ["pos", "neg", "step"]
    )
    return _compute_roc_points(running_totals, by, score).drop(score)


def binned_roc_curve(
    scored: DataFrame, by: Sequence[str] = (), bins: int = ROC_BINS
) -> DataFrame:
    """Return the `roc_curve` points at the edges of the non-empty ``probability`` bins."""
    bin_index = least(floor(col("probability") * bins), lit(bins - 1)).cast("int")
    counts = _label_counts(
        _filter_labelled(scored).withColumn("bin", bin_index), by, "bin"
    )
    running_window = Window.partitionBy(*by).orderBy(desc("bin"))
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {}
    for name, weight in {"pos": "pos", "neg": "neg", "step": lit(1)}.items():
        sums[f"{name}_running"] = F.sum(weight).over(running_window)
        sums[f"{name}_total"] = F.sum(weight).over(total_window)
    return _compute_roc_points(counts.withColumns(sums), by, "bin")


def roc_line(
    scored: DataFrame, by: Sequence[str] = (), bins: int = ROC_BINS
) -> DataFrame:
    """Format `binned_roc_curve` as a ``curve`` string for plotting: ``(0.0,0.0)(0.25,0.5)...``."""
    pair = concat(lit("("), format_rate("fpr"), lit(","), format_rate("tpr"), lit(")"))
    sorted_points = sort_array(collect_list(struct("point", pair.alias("pair"))))
    curves = binned_roc_curve(scored, by, bins).groupBy(*by)
    return curves.agg(array_join(sorted_points["pair"], "").alias("curve"))


def format_rate(name: str) -> Column:
    """Format a rate with one to four decimals, rounding its exact binary value half to even."""
    # Java 17 treats 0.00005 as a rounding tie, although the nearest double is slightly larger.
    rate = f"if({name} = 5e-5, 1e-4, {name})"
    return expr(f"format_number({rate}, '0.0###')")


def _filter_labelled(scored: DataFrame) -> DataFrame:
    return scored.filter(isnotnull("label"))


def _label_counts(scored: DataFrame, by: Sequence[str], score: str) -> DataFrame:
    label = col("label")
    return scored.groupBy(*by, score).agg(
        count_if(label == FLAGGED).alias("pos"),
        count_if(label == VERIFIED).alias("neg"),
    )


def _compute_auc(running_totals: DataFrame, by: Sequence[str]) -> DataFrame:
    # Use a double because the pair count overflows a 64-bit integer at a few billion posts.
    concordant_pairs = F.sum(col("neg") * (col("pos_running") - col("pos") / 2))
    n_pos, n_neg = F.sum("pos"), F.sum("neg")
    return running_totals.groupBy(*by).agg(
        coalesce(n_pos, lit(0)).alias("n_pos"),
        coalesce(n_neg, lit(0)).alias("n_neg"),
        try_divide(concordant_pairs, n_pos.cast("double") * n_neg).alias("auc"),
    )


def _compute_roc_points(
    running_totals: DataFrame, by: Sequence[str], score: str
) -> DataFrame:
    """Convert running totals to ROC points. The first and last steps also emit the endpoints."""
    step = col("step_running")
    last_step = col("step_total")
    point = col("point")
    points = sequence(
        step - (step == 1).cast("int"), step + (step == last_step).cast("int")
    )

    def compute_rate(name: str) -> Column:
        return when(point == 0, 0.0).otherwise(
            col(f"{name}_running") / col(f"{name}_total")
        )

    return (
        running_totals.filter((col("pos_total") > 0) & (col("neg_total") > 0))
        .withColumn("point", explode(points))
        .select(
            *by,
            point,
            when(point == step, col(score)).alias(score),
            compute_rate("neg").alias("fpr"),
            compute_rate("pos").alias("tpr"),
        )
    )
