"""Queries that profile the tables, the extraction filters and the two classes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from postlens.operators import curation, profiling
from postlens.queries import sql_terms as terms
from postlens.sources.tables import read_table


def profile_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the schema, row count and null counts of the flagged posts and accounts tables."""
    posts_profile, accounts_profile = (
        profiling.profile_columns(read_table(spark, data_dir, table_name)).select(
            lit(table_name).alias("table_name"), "*"
        )
        for table_name in ("flagged_posts", "flagged_accounts")
    )
    return posts_profile.union(accounts_profile)


PROFILE_DATASET_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, name AS column_name, (cid + 1)::INT AS position,
           replace(lower(type), 'varchar', 'string') AS data_type,
           (SELECT count(*) FROM {table}) AS n_rows, n_null
    FROM pragma_table_info('{table}')
    JOIN (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM {table})
          ON COLUMNS(*) INTO NAME name VALUE n_null) USING (name)"""
    for table in ("flagged_posts", "flagged_accounts")
)


def filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dump records before and after the extraction filters."""
    records = read_table(spark, data_dir, "flagged_posts")
    return profiling.filter_funnel(
        records, {"n_kept": curation.all_of(curation.flagged_filters())}
    )


FILTER_FUNNEL_SQL = f"""
    SELECT count(*) AS n_total, count(*) FILTER ({terms.IS_FLAGGED}) AS n_kept FROM flagged_posts"""


def flagged_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records remaining after each extraction filter, per dump file."""
    filters = dict(
        zip(("n_language", "n_original", "n_kept"), curation.flagged_filters())
    )
    records = read_table(spark, data_dir, "flagged_posts")
    return profiling.filter_funnel(records, filters, by=["source_file"])


FLAGGED_FILTER_FUNNEL_SQL = f"""
    SELECT source_file, count(*) AS n_total, count(*) FILTER (tweet_language = 'tr') AS n_language,
           count(*) FILTER (tweet_language = 'tr' AND is_retweet = 'false') AS n_original,
           count(*) FILTER ({terms.IS_FLAGGED}) AS n_kept
    FROM flagged_posts GROUP BY ALL"""


def archive_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages remaining after each verified-corpus filter, per archive day."""
    messages = read_table(spark, data_dir, "archive_posts")
    filters = dict(
        zip(
            ("n_language", "n_original", "n_verified"),
            curation.verified_filters(messages),
        )
    )
    filters["n_with_text"] = curation.full_text().isNotNull()
    return profiling.filter_funnel(messages, filters, by=["day"])


ARCHIVE_FILTER_FUNNEL_SQL = f"""
    SELECT day, count(*) AS n_total, count(*) FILTER (lang = 'tr') AS n_language,
           count(*) FILTER ({terms.IS_ORIGINAL}) AS n_original,
           count(*) FILTER ({terms.IS_VERIFIED}) AS n_verified,
           count({terms.FULL_TEXT}) FILTER ({terms.IS_VERIFIED}) AS n_with_text
    FROM archive_posts GROUP BY ALL"""


def creation_month_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each class's distribution of posts by the author's account creation month."""
    return profiling.creation_month_by_class(
        read_table(spark, data_dir, "labelled_posts")
    )


CREATION_MONTH_BY_CLASS_SQL = r"""
    WITH dated AS (
        SELECT label, account_creation_date AS created,
               list_position(string_split('Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec', ' '),
                             created[5:7]) AS number
        FROM labelled_posts)
    SELECT label,
           CASE WHEN regexp_matches(created, '^\d{4}-\d\d-\d\d') THEN created[:7]
                WHEN number > 0 AND regexp_full_match(
                    created, '[A-Z][a-z]{2} ... \d\d \d\d:\d\d:\d\d [+-]\d{4} \d{4}')
                    THEN printf('%s-%02d', created[27:], number)
                ELSE 'unknown' END AS month,
           count(*) AS n_posts, count(*) / sum(count(*)) OVER (PARTITION BY label) AS share
    FROM dated GROUP BY label, month"""


def class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two classes by size, text length, and follower and following counts."""
    return profiling.class_profile(read_table(spark, data_dir, "labelled_posts"))


CLASS_PROFILE_SQL = f"""
    SELECT label, count(*) AS n_posts, count(tweet_text) AS n_with_text,
           count(nullif(user_profile_description, '')) AS n_described,
           avg(length(tweet_text)) AS mean_length,
           median({terms.parse_bigint("follower_count")}::DOUBLE) AS median_followers,
           median({terms.parse_bigint("following_count")}::DOUBLE) AS median_following
    FROM labelled_posts GROUP BY ALL"""


def approx_follower_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of follower and following counts per class."""
    return profiling.audience_quantiles(read_table(spark, data_dir, "labelled_posts"))
