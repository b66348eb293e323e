"""Reports on the flagged accounts."""

from pyspark.sql import DataFrame, SparkSession

from postlens.functions import dates
from postlens.operators import accounts
from postlens.queries import sql_terms as terms
from postlens.schemas import ACCOUNT_KEY
from postlens.sources.tables import read_table
from postlens.workspace import materialize


def month_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed account with its creation month."""
    month = dates.month_bucket("account_creation_date").alias("month")
    return _read_flagged_accounts(spark, data_dir).select(*ACCOUNT_KEY, month)


MONTH_BUCKET_SQL = f"""
    SELECT userid, account_creation_date, {terms.CREATION_MONTH} AS month FROM flagged_accounts"""


def accounts_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listed accounts by creation month."""
    return accounts.accounts_per_month(_read_flagged_accounts(spark, data_dir))


ACCOUNTS_PER_MONTH_SQL = f"""
    SELECT {terms.CREATION_MONTH} AS month, count(*) AS n_accounts FROM flagged_accounts GROUP BY ALL"""


def sort_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `accounts_per_month` sorted by month, with a 1-based ``position``."""
    return accounts.add_month_position(materialize(accounts_per_month(spark, data_dir)))


SORT_HISTOGRAM_SQL = f"""
    SELECT *, row_number() OVER (ORDER BY month) AS position FROM ({ACCOUNTS_PER_MONTH_SQL})"""


def posts_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per account across all dumps."""
    return accounts.posts_per_account(_read_flagged_posts(spark, data_dir))


POSTS_PER_ACCOUNT_SQL = """
    SELECT userid, account_creation_date, count(*) AS n_posts FROM flagged_posts GROUP BY ALL"""


def account_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account list's row count and the number of accounts in the dumps."""
    return accounts.account_counts(
        _read_flagged_accounts(spark, data_dir), _read_flagged_posts(spark, data_dir)
    )


ACCOUNT_COUNTS_SQL = f"""
    SELECT (SELECT count(*) FROM flagged_accounts) AS n_listed,
           (SELECT count(*) FROM ({POSTS_PER_ACCOUNT_SQL})) AS n_posting"""


def reconcile_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the account list with the dumps.

    Identifies accounts without posts, unlisted accounts, duplicate listings and conflicting
    creation dates.
    """
    return accounts.reconcile_accounts(
        _read_flagged_accounts(spark, data_dir), _read_flagged_posts(spark, data_dir)
    )


RECONCILE_ACCOUNTS_SQL = f"""
    SELECT userid, coalesce(listings, 0) AS n_listed, coalesce(posts, 0)::BIGINT AS n_posts,
           coalesce(dates, 0) AS n_dates,
           CASE WHEN posts IS NULL THEN 'silent' WHEN listings IS NULL THEN 'unlisted'
                ELSE 'active' END AS status
    FROM (SELECT userid, count(*) AS listings FROM flagged_accounts GROUP BY ALL)
    FULL JOIN (SELECT userid, sum(n_posts) AS posts, count(*) AS dates
               FROM ({POSTS_PER_ACCOUNT_SQL}) GROUP BY ALL) USING (userid)
    WHERE userid IS NOT NULL"""


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate posting activity by account creation month."""
    return accounts.cohort_activity(_read_flagged_posts(spark, data_dir))


COHORT_ACTIVITY_SQL = f"""
    SELECT {terms.CREATION_MONTH} AS month, count(*) AS n_accounts, sum(size)::BIGINT AS n_posts,
           max(size) AS max_posts, median(size::DOUBLE) AS median_posts
    FROM ({POSTS_PER_ACCOUNT_SQL}) sizes(userid, account_creation_date, size) GROUP BY ALL"""


def flagged_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts and accounts by month and language, to help choose what to extract."""
    return accounts.monthly_volume(_read_flagged_posts(spark, data_dir))


FLAGGED_MONTHLY_VOLUME_SQL = r"""
    SELECT coalesce(nullif(regexp_extract(tweet_time, '\d{4}-\d\d'), ''), 'unknown') AS period,
           tweet_language, count(*) AS n_posts,
           count(*) FILTER (is_retweet = 'false') AS n_original,
           count(DISTINCT userid) AS n_accounts
    FROM flagged_posts GROUP BY ALL"""


def approx_account_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct account count per dump and across all dumps."""
    return accounts.estimate_account_counts(_read_flagged_posts(spark, data_dir))


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: accounts with at least 1% of records, which could dominate training."""
    return accounts.find_heavy_hitter_accounts(_read_flagged_posts(spark, data_dir))


HEAVY_ACCOUNTS_SQL = """
    SELECT userid, count(*) AS posts_estimate, (sum(count(*)) OVER ())::BIGINT AS n_total
    FROM flagged_posts WHERE userid IS NOT NULL GROUP BY userid
    QUALIFY 100 * posts_estimate >= n_total"""


def _read_flagged_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flagged_accounts")


def _read_flagged_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flagged_posts")
