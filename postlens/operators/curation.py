"""Filter posts from the two sources and map them to the canonical schema.

*Records* are the flat rows of the flagged accounts' dumps; *messages* are the nested rows of the
public feed. Predicates are column expressions, so filters and their reports share one definition.
A predicate that evaluates to null is treated as false.
"""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from postlens.defaults import LANGUAGE, PERIOD
from postlens.functions.records import format_record, parse_record_fields
from postlens.functions.strings import clean_line, parse_count
from postlens.schemas import CANONICAL_COLUMNS, COUNT_COLUMNS, FLAGGED, VERIFIED

# Message fields that must be non-null to build a text record, and the top-level fields it reads.
REQUIRED_FIELDS = (
    "text",
    "lang",
    "user.followers_count",
    "user.friends_count",
    "user.verified",
)
TEXT_RECORD_FIELDS = ("text", "lang", "user", "extended_tweet", "retweeted_status")


def all_of(predicates: Iterable[Column]) -> Column:
    return reduce(operator.and_, predicates)


def matches_language(column: str, language: str = LANGUAGE) -> Column:
    """Match the language code exactly, without case folding or trimming whitespace."""
    return col(column) == language


def matches_period(period: Column | str = PERIOD) -> Column:
    """Match ``period`` as a substring of ``tweet_time``; dump timestamps are too dirty to parse."""
    return col("tweet_time").contains(period)


def is_original_record() -> Column:
    """Check that ``is_retweet`` is exactly the string ``false``."""
    return col("is_retweet") == "false"


def is_original_message(messages: DataFrame) -> Column:
    """Check that ``retweeted_status`` is null. Always true if the column is missing."""
    if "retweeted_status" not in messages.columns:
        return lit(True)
    return col("retweeted_status").isNull()


def has_verified_author() -> Column:
    return col("user.verified")


def is_complete(columns: Sequence[str] = REQUIRED_FIELDS) -> Column:
    return all_of(col(name).isNotNull() for name in columns)


def full_text() -> Column:
    """Return a message's untruncated text, even if empty, falling back to ``text`` if null."""
    return coalesce("extended_tweet.full_text", "text")


def flagged_filters(
    language: str = LANGUAGE, period: Column | str = PERIOD
) -> list[Column]:
    """Return the language, non-repost and period predicates for the flagged corpus."""
    return [
        matches_language("tweet_language", language),
        is_original_record(),
        matches_period(period),
    ]


def verified_filters(messages: DataFrame, language: str = LANGUAGE) -> list[Column]:
    """Return the language, non-repost and author predicates for the verified corpus."""
    return [
        matches_language("lang", language),
        is_original_message(messages),
        has_verified_author(),
    ]


def filter_original_messages(
    messages: DataFrame, language: str = LANGUAGE
) -> DataFrame:
    """Return the messages in ``language`` that are not reposts."""
    return messages.filter(
        matches_language("lang", language) & is_original_message(messages)
    )


def flatten_author(messages: DataFrame) -> DataFrame:
    """Flatten the profile fields of the ``user`` struct, using the dumps' column names."""
    return messages.withColumns(
        {
            "user_profile_description": col("user.description"),
            "follower_count": col("user.followers_count"),
            "following_count": col("user.friends_count"),
            "account_creation_date": col("user.created_at"),
            "verified": has_verified_author(),
        }
    )


def flatten_messages(messages: DataFrame) -> DataFrame:
    """Add all canonical columns, ``verified`` and ``is_repost`` to messages."""
    return flatten_author(messages).withColumns(
        {
            "tweet_text": full_text(),
            "tweet_time": col("created_at"),
            "is_repost": ~is_original_message(messages),
        }
    )


def project_canonical(posts: DataFrame, keep: Sequence[Column | str] = ()) -> DataFrame:
    """Select the canonical columns in order, followed by ``keep``, parsing counts as numbers."""
    dtypes = dict(posts.dtypes)
    parsed_counts = {
        name: parse_count(name) for name in COUNT_COLUMNS if dtypes[name] == "string"
    }
    return posts.withColumns(parsed_counts).select(*CANONICAL_COLUMNS, *keep)


def build_flagged_corpus(
    records: DataFrame,
    language: str = LANGUAGE,
    period: Column | str = PERIOD,
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Return flagged accounts' original posts for one language and period, in canonical form."""
    return project_canonical(
        records.filter(all_of(flagged_filters(language, period))), keep
    )


def build_verified_corpus(
    messages: DataFrame, language: str = LANGUAGE, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Return verified authors' original posts for one language, in canonical form."""
    filtered = messages.filter(all_of(verified_filters(messages, language)))
    return project_canonical(flatten_messages(filtered), keep)


def union_with_labels(flagged: DataFrame, verified: DataFrame) -> DataFrame:
    """Union the flagged (``label`` 1) and verified (``label`` 0) corpora without deduplicating."""
    positives = flagged.withColumn("label", lit(FLAGGED))
    return positives.unionByName(verified.withColumn("label", lit(VERIFIED)))


def build_flagged_lines(records: DataFrame, language: str = LANGUAGE) -> DataFrame:
    """Return a cleaned ``line`` for each original record in ``language`` with non-null text."""
    predicates = [matches_language("tweet_language", language), is_original_record()]
    filtered = records.filter(all_of(predicates) & is_complete(["tweet_text"]))
    return filtered.select(clean_line("tweet_text").alias("line"))


def format_text_record() -> Column:
    """Format a message as one line: cleaned full text, follower and following counts, verified."""
    return format_record(
        clean_line(full_text()),
        "user.followers_count",
        "user.friends_count",
        "user.verified",
    )


def build_text_records(messages: DataFrame, language: str = LANGUAGE) -> DataFrame:
    """Return ``day, hour, line`` for original messages in ``language`` with all required fields."""
    complete_messages = filter_original_messages(messages, language).filter(
        is_complete()
    )
    return complete_messages.select("day", "hour", format_text_record().alias("line"))


def parse_text_records(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with parsed ``text, followers, following, verified``; null if malformed."""
    return lines.withColumns(parse_record_fields("line")).drop("line")
