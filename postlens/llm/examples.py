"""Bounded sampling of labelled texts for classifier training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit

from postlens.functions.hashing import seeded_hash
from postlens.llm.runtime import sanitize_utf8

MAX_EXAMPLES = 20_000


def labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    label_columns: Sequence[str],
    max_examples: int,
    seed: int,
) -> DataFrame:
    """Sample up to ``max_examples`` ids and return their full texts and 0/1 ``label_columns``.

    Rows of ``labels`` with a null id or label are dropped, and null text is treated as empty.
    Duplicate texts are merged into one example, which is positive if any duplicate is. ``draw`` is
    a seeded hash of the text, used to order the examples and split them into folds.
    """
    label_aggs = [F.max(col(name).cast("int")).alias(name) for name in label_columns]
    valid_labels = (
        labels.select("doc_id", *label_columns)
        .dropna()
        .groupBy("doc_id")
        .agg(*label_aggs)
    )
    sampled_labels = valid_labels.orderBy(
        seeded_hash("doc_id", "examples", seed)
    ).limit(max_examples)
    texts = documents.select(
        "doc_id", coalesce(sanitize_utf8("text"), lit("")).alias("text")
    )
    examples = (
        texts.join(broadcast(sampled_labels), "doc_id").groupBy("text").agg(*label_aggs)
    )
    return examples.withColumn("draw", seeded_hash("text", "folds", seed))
