"""The shapes of the data: dump records, feed messages, canonical posts and output folders."""

from typing import NamedTuple

FLAGGED = 1
VERIFIED = 0
LABELS = (VERIFIED, FLAGGED)

# The fields of a CSV dump of flagged accounts' posts, in file order.
DUMP_COLUMNS = (
    "tweetid",
    "userid",
    "user_screen_name",
    "user_reported_location",
    "user_profile_description",
    "follower_count",
    "following_count",
    "account_creation_date",
    "tweet_language",
    "tweet_text",
    "tweet_time",
    "is_retweet",
    "hashtags",
)

# The columns that both sources are mapped to, in file order.
CANONICAL_COLUMNS = (
    "user_profile_description",
    "follower_count",
    "following_count",
    "account_creation_date",
    "tweet_text",
    "tweet_time",
)
COUNT_COLUMNS = ("follower_count", "following_count")

# What identifies an account in the dumps.
ACCOUNT_KEY = ("userid", "account_creation_date")

# The top-level members of a feed message that jobs read, with their types.
MESSAGE_FIELDS = {
    "id": "bigint",
    "created_at": "string",
    "text": "string",
    "lang": "string",
    "user": (
        "struct<id: bigint, screen_name: string, description: string, followers_count: bigint,"
        " friends_count: bigint, created_at: string, verified: boolean>"
    ),
    "extended_tweet": "struct<full_text: string>",
    "retweeted_status": "struct<id: bigint>",
    "delete": "string",
    "limit": "string",
}
NOTICE_FIELDS = ("delete", "limit")
POST_FIELDS = tuple(name for name in MESSAGE_FIELDS if name not in NOTICE_FIELDS)

# A text folder is complete once it holds the marker; only files with the prefix hold data.
COMMIT_MARKER = "_SUCCESS"
DATA_FILE_PREFIX = "part-"

# Some streams write a folder per batch, which shows up as this column when their output is read.
BATCH_COLUMN = "batch"

HOURS_PER_DAY = 24


class Hour(NamedTuple):
    """One folder of the archive. Both parts are two-digit strings."""

    day: str
    hour: str


def message_type(fields: tuple[str, ...] = POST_FIELDS) -> str:
    """The struct type of the chosen members. The JSON parser skips all others unread."""
    return (
        "struct<"
        + ", ".join(f"`{name}`: {MESSAGE_FIELDS[name]}" for name in fields)
        + ">"
    )
