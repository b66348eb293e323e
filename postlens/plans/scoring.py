"""Jobs that score posts with saved detectors and write the results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from postlens.defaults import LANGUAGE
from postlens.ml.metrics import roc_line
from postlens.ml.store import score_with_saved_models
from postlens.operators.suspects import select_scorable_posts, summarize_scores
from postlens.sources.text_folders import read_partitioned_lines


def score_archive(
    messages: DataFrame,
    model_path: str,
    target: str,
    language: str = LANGUAGE,
    encoders: Sequence[str] | None = None,
) -> DataFrame:
    """Overwrite a Parquet table with every original post's score, and return an hourly summary."""
    scored = score_with_saved_models(
        select_scorable_posts(messages, language), model_path, encoders
    )
    scores = scored.drop("tweet_text")
    scores.write.parquet(target, "overwrite")
    stored_scores = messages.sparkSession.read.schema(scores.schema).parquet(target)
    return summarize_scores(stored_scores, "day", "hour")


def export_roc_curves(scored: DataFrame, target: str) -> DataFrame:
    """Overwrite ``target`` with one ROC text file per model, and return ``model_id, curve``."""
    curves = roc_line(scored, ["model_id"])
    curves.write.partitionBy("model_id").mode("overwrite").text(target)
    stored_curves = read_partitioned_lines(
        scored.sparkSession, target, "model_id bigint"
    )
    return stored_curves.withColumnRenamed("line", "curve")
