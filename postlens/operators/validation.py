"""Data quality checks for input that the extraction jobs would silently drop or blank out."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, isnull, when

from postlens.functions.dates import first_period
from postlens.functions.strings import is_blank, parse_count
from postlens.operators.curation import REQUIRED_FIELDS, all_of, is_complete
from postlens.operators.messages import with_message
from postlens.schemas import COUNT_COLUMNS, NOTICE_FIELDS

LINE_KINDS = ("blank", "broken", "notice", "incomplete", "complete")


def with_validation_errors(records: DataFrame) -> DataFrame:
    """Add ``reasons``: a dump record's comma-separated validation errors, or empty if valid."""
    has_valid_counts = all_of(
        isnull(name) | parse_count(name).isNotNull() for name in COUNT_COLUMNS
    )
    error_conditions = {
        "no_text": is_blank("tweet_text"),
        "no_language": isnull("tweet_language"),
        "bad_flag": isnull("is_retweet") | ~col("is_retweet").isin("true", "false"),
        "bad_time": first_period("tweet_time").isNull(),
        "bad_count": ~has_valid_counts,
    }
    reasons = [
        when(condition, reason) for reason, condition in error_conditions.items()
    ]
    return records.withColumn("reasons", concat_ws(",", *reasons))


def with_line_kind(lines: DataFrame) -> DataFrame:
    """Add ``kind``: the first category in `LINE_KINDS` that matches each archive line."""
    is_post = all_of(isnull(f"message.{name}") for name in NOTICE_FIELDS)
    kind = (
        when(is_blank("line"), "blank")
        .when(isnull("message"), "broken")
        .when(~is_post, "notice")
        .when(
            ~is_complete([f"message.{name}" for name in REQUIRED_FIELDS]), "incomplete"
        )
        .otherwise("complete")
    )
    parsed = with_message(lines, ("text", "lang", "user", *NOTICE_FIELDS))
    return parsed.withColumn("kind", kind).drop("message")
