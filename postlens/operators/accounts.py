"""Statistics on flagged accounts: counts, creation dates and posting activity.

Every operation starts with a count that Spark partially aggregates before the shuffle. This limits
skew: even an account with a large share of all posts contributes only one row per task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from postlens.functions.dates import UNKNOWN, first_period, month_bucket
from postlens.operators.curation import is_original_record
from postlens.operators.ordering import (
    median_from_counts,
    with_running_totals,
    cumulative_value_counts,
)
from postlens.schemas import ACCOUNT_KEY


def accounts_per_month(accounts: DataFrame) -> DataFrame:
    """Count the rows of an account list by ``month`` of creation."""
    return accounts.groupBy(_creation_month()).agg(count("*").alias("n_accounts"))


def add_month_position(histogram: DataFrame) -> DataFrame:
    """Sort lexicographically by ``month`` and add a 1-based ``position`` column.

    ``histogram`` must be materialised and have one row per month. Months are extracted from
    unvalidated strings, so their cardinality is unbounded.
    """
    numbered = with_running_totals(
        histogram.withColumn("one", lit(1)), [], ["month"], ["one"]
    )
    position = col("one_running").alias("position")
    return numbered.select(*histogram.columns, position).orderBy("position")


def posts_per_account(records: DataFrame) -> DataFrame:
    """Count records by account id and creation date, including null keys."""
    return records.groupBy(*ACCOUNT_KEY).agg(count("*").alias("n_posts"))


def account_counts(accounts: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row with the account list's size and the exact number of accounts in the dumps."""
    listed = accounts.select(lit(True).alias("listed"))
    posting = posts_per_account(records).select(lit(False).alias("listed"))
    return listed.union(posting).agg(
        count_if("listed").alias("n_listed"),
        count_if(~col("listed")).alias("n_posting"),
    )


def reconcile_accounts(accounts: DataFrame, records: DataFrame) -> DataFrame:
    """Reconcile the account list with the dumps by account id.

    ``status`` is ``silent`` (list only), ``unlisted`` (dumps only) or ``active`` (both).
    """
    listed = accounts.select("userid", lit(True).alias("listed"))
    post_counts = posts_per_account(records).select("userid", "n_posts")
    status = (
        when(col("n_posts") == 0, "silent")
        .when(col("n_listed") == 0, "unlisted")
        .otherwise("active")
    )
    return (
        listed.unionByName(post_counts, allowMissingColumns=True)
        .filter(isnotnull("userid"))
        .groupBy("userid")
        .agg(
            count("listed").alias("n_listed"),
            coalesce(F.sum("n_posts"), lit(0)).alias("n_posts"),
            count("n_posts").alias("n_dates"),
        )
        .withColumn("status", status)
    )


def cohort_activity(records: DataFrame) -> DataFrame:
    """Compute the account count and total, maximum and median post counts by creation month."""
    post_counts = posts_per_account(records).select(
        _creation_month(), col("n_posts").alias("size")
    )
    post_count = col("size")
    return (
        cumulative_value_counts(post_counts, ["month"], "size")
        .groupBy("month")
        .agg(
            F.sum("n").alias("n_accounts"),
            F.sum(post_count * col("n")).alias("n_posts"),
            F.max(post_count).alias("max_posts"),
            median_from_counts(post_count).alias("median_posts"),
        )
    )


def monthly_volume(records: DataFrame) -> DataFrame:
    """Count records, original posts and distinct accounts by posting period and language."""
    period = coalesce(first_period("tweet_time"), lit(UNKNOWN)).alias("period")
    return records.groupBy(period, "tweet_language").agg(
        count("*").alias("n_posts"),
        count_if(is_original_record()).alias("n_original"),
        count_distinct("userid").alias("n_accounts"),
    )


def estimate_account_counts(records: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct accounts per ``source_file``, plus an overall row where it is null.

    Only HyperLogLog sketches of ``2 ** precision`` registers are shuffled. The default precision
    gives a relative error of about 0.8%.
    """
    # xxhash64 skips nulls, so include a null flag to distinguish (null, x) from (x, null).
    account_hash = xxhash64(isnull(ACCOUNT_KEY[0]), *ACCOUNT_KEY)
    per_file = records.groupBy("source_file").agg(
        count("*").alias("n_posts"),
        hll_sketch_agg(account_hash, precision).alias("sketch"),
    )
    overall = per_file.agg(
        coalesce(F.sum("n_posts"), lit(0)).alias("n_posts"),
        hll_union_agg("sketch").alias("sketch"),
    )
    return per_file.unionByName(overall, allowMissingColumns=True).select(
        "source_file",
        "n_posts",
        hll_sketch_estimate("sketch").alias("accounts_estimate"),
    )


def find_heavy_hitter_accounts(
    records: DataFrame, inverse_support: int = 100
) -> DataFrame:
    """Find accounts with at least ``1 / inverse_support`` of the records that have an account id.

    ``freqItems`` returns at most ``2 * inverse_support`` candidates, with no false negatives. A
    second scan counts only those candidates, so the long tail of accounts is never shuffled.
    """
    user_ids = records.select("userid").filter(isnotnull("userid"))
    candidates = user_ids.freqItems(["userid"], support=0.5 / inverse_support).first()[
        0
    ]
    candidate_id = when(col("userid").isin(candidates), col("userid")).alias("userid")
    counts = user_ids.groupBy(candidate_id).agg(count("*").alias("posts_estimate"))
    summary = counts.agg(
        collect_list(struct("userid", "posts_estimate")).alias("candidates"),
        F.sum("posts_estimate").alias("n_total"),
    )
    return summary.select(inline("candidates"), "n_total").filter(
        isnotnull("userid")
        & (col("posts_estimate") * inverse_support >= col("n_total"))
    )


def _creation_month() -> Column:
    return month_bucket("account_creation_date").alias("month")
