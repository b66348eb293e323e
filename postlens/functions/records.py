"""Format and parse unquoted ``text,followers,following,verified`` records."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    left,
    length,
    lit,
    split,
    substring_index,
    when,
)


def format_record(
    text: Column | str,
    followers: Column | str,
    following: Column | str,
    verified: Column | str,
) -> Column:
    """Join the four fields with commas. Return null if any is null, so fields never shift."""
    comma = lit(",")
    return concat(text, comma, followers, comma, following, comma, verified)


def parse_record_fields(line: Column | str) -> dict[str, Column]:
    """Parse a line into typed columns keyed by field name, all null if the line is malformed.

    The text is unquoted and may contain commas, so the last three fields determine where it ends.
    """
    tail = substring_index(line, ",", -3)
    text_length = length(line) - length(tail) - 1
    is_valid = tail.rlike(r"\A-?\d+,-?\d+,(?:true|false)\z") & (text_length >= 0)
    values = split(tail, ",")
    fields = {
        "text": left(line, text_length),
        "followers": get(values, 0).try_cast("bigint"),
        "following": get(values, 1).try_cast("bigint"),
        "verified": tail.endswith("true"),
    }
    return {name: when(is_valid, value) for name, value in fields.items()}
