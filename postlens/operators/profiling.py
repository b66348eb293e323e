"""Data profiling for tables, filters and the two classes of labelled posts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    get,
    length,
    lit,
    percentile_approx,
    posexplode,
    when,
)

from postlens.functions.dates import creation_month
from postlens.functions.planning import nested_literal
from postlens.functions.strings import parse_count
from postlens.operators.ordering import median_from_counts, cumulative_value_counts
from postlens.schemas import COUNT_COLUMNS

PERCENTILES = (10, 25, 50, 75, 90, 99)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, type, row count and null count, using a single scan."""
    column_metadata = nested_literal(
        [{"name": name, "type": data_type} for name, data_type in df.dtypes],
        "array<struct<name: string, type: string>>",
    )
    renamed = df.toDF(*[f"column_{index}" for index in range(len(df.columns))])
    counts = renamed.agg(
        count("*").alias("n_rows"),
        array(*map(count, renamed.columns)).alias("n_filled"),
    )
    return counts.select(
        "*", posexplode(column_metadata).alias("index", "column")
    ).select(
        col("column.name").alias("column_name"),
        (col("index") + 1).alias("position"),
        col("column.type").alias("data_type"),
        "n_rows",
        (col("n_rows") - get("n_filled", "index")).alias("n_null"),
    )


def filter_funnel(
    df: DataFrame, predicates: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Count all rows as ``n_total``, then the rows remaining after each named predicate in turn."""
    counts = [count("*").alias("n_total")]
    cumulative_filter = lit(True)
    for name, predicate in predicates.items():
        cumulative_filter = cumulative_filter & predicate
        counts.append(count_if(cumulative_filter).alias(name))
    return df.groupBy(*by).agg(*counts)


def creation_month_by_class(posts: DataFrame) -> DataFrame:
    """Return the count and share of each label's posts by account creation month.

    A month has a four-digit year and a two-digit month number, which bounds the window at about
    a million rows per label.
    """
    month = creation_month("account_creation_date").alias("month")
    counts = posts.groupBy("label", month).agg(count("*").alias("n_posts"))
    class_total = F.sum("n_posts").over(Window.partitionBy("label"))
    return counts.withColumn("share", col("n_posts") / class_total)


def class_profile(posts: DataFrame) -> DataFrame:
    """Return post counts, mean text length and exact follower and following medians per label."""
    class_stats = posts.groupBy("label").agg(
        count("*").alias("n_posts"),
        count("tweet_text").alias("n_with_text"),
        count_if(col("user_profile_description") != "").alias("n_described"),
        avg(length("tweet_text")).alias("mean_length"),
    )

    def median(measure: str) -> Column:
        return median_from_counts(when(col("measure") == measure, col("value")))

    medians = (
        cumulative_value_counts(
            _unpivot_audience_counts(posts), ["label", "measure"], "value"
        )
        .groupBy("label")
        .agg(
            median("follower_count").alias("median_followers"),
            median("following_count").alias("median_following"),
        )
    )
    return class_stats.join(medians, "label", "left")


def audience_quantiles(
    posts: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 1000
) -> DataFrame:
    """Return approximate percentiles of the follower and following counts per label.

    The relative rank error is at most ``1 / accuracy``.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = (
        _unpivot_audience_counts(posts)
        .groupBy("label", "measure")
        .agg(
            count("value").alias("n_values"),
            percentile_approx("value", fractions, accuracy).alias("estimates"),
        )
    )
    exploded = quantiles.select(
        "*", posexplode(lit(list(percentiles))).alias("index", "percent")
    )
    estimate = get("estimates", "index").alias("estimate")
    return exploded.select("label", "measure", "percent", "n_values", estimate)


def _unpivot_audience_counts(posts: DataFrame) -> DataFrame:
    parsed_counts = posts.select(
        "label", *[parse_count(name).alias(name) for name in COUNT_COLUMNS]
    )
    return parsed_counts.unpivot("label", list(COUNT_COLUMNS), "measure", "value")
