"""Trimming, whitespace normalisation, sentence splitting, tokenisation and count parsing."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    coalesce,
    concat,
    lit,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    rtrim,
    split,
    substr,
    substring_index,
    trim,
    url_decode,
    when,
)

# Padding covers U+0000 through U+0020 (space).
PADDING = "".join(map(chr, range(0x21)))
# Unicode White_Space plus the separators U+001C to U+001F. The highest code point is U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

TOKEN_PATTERN = r"[\p{L}\p{N}]+"
SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"
_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]+"
SENTENCE_BOUNDARY_PATTERN = f"(?<=[.!?]){_WHITESPACE_PATTERN}"


def trim_padding(text: Column | str) -> Column:
    """Remove leading and trailing characters up to U+0020."""
    return btrim(text, lit(PADDING))


def is_blank(text: Column | str) -> Column:
    """Return true if the text is null or has no character above U+0020."""
    return ~coalesce(regexp_like(text, lit(r"[^\x00-\x20]")), lit(False))


def clean_line(text: Column | str) -> Column:
    """Trim the text and replace each run of tabs and line breaks with a single space."""
    return regexp_replace(trim_padding(text), r"[\t\n\r]+", " ")


def strip_carriage_returns(line: Column | str) -> Column:
    """Remove trailing carriage returns left by CRLF line endings."""
    return rtrim(line, lit("\r"))


def collapse_whitespace(text: Column | str) -> Column:
    """Trim whitespace from both ends and collapse each remaining run into a single space."""
    return trim(regexp_replace(text, _WHITESPACE_PATTERN, " "))


def sentences(text: Column | str) -> Column:
    """Split text into sentences, in order, on whitespace that follows ``.``, ``!`` or ``?``.

    Dots inside URLs and numbers are not sentence boundaries. Blank text yields no sentences.
    """
    stripped = btrim(text, lit(WHITE_SPACE))
    return array_remove(split(stripped, SENTENCE_BOUNDARY_PATTERN), "")


def tokens(text: Column | str) -> Column:
    """Tokenise text into maximal runs of Unicode letters and numbers, in order."""
    return regexp_extract_all(text, lit(TOKEN_PATTERN), 0)


def split_segments(
    text: Column | str,
    token_pattern: str = TOKEN_PATTERN,
    sep_pattern: str = SEPARATOR_PATTERN,
) -> Column:
    """Split text losslessly into alternating separators and tokens, with tokens at odd indices.

    A space is prepended so the first segment is always a separator; `join_segments` removes it.
    """
    return regexp_extract_all(
        concat(lit(" "), text), lit(f"{sep_pattern}|{token_pattern}"), 0
    )


def transform_tokens(
    segments: Column | str, transform: Callable[[Column], Column]
) -> Column:
    """Extract the tokens from `split_segments` output and apply ``transform`` to them.

    The function is applied once per text rather than once per token, so it must preserve spaces.
    """
    joined_tokens = array_join(F.filter(segments, lambda _, index: index % 2 == 1), " ")
    return array_remove(split(transform(joined_tokens), " "), "")


def join_segments(segments: Column | str) -> Column:
    """Reassemble text from the output of `split_segments`."""
    return substr(array_join(segments, ""), lit(2))


def parse_count(text: Column | str) -> Column:
    """Parse optionally signed and padded ASCII digits as a bigint; null if invalid or too large."""
    is_integer = regexp_like(text, lit(r"\A[\x00-\x20]*+[+-]?[0-9]++[\x00-\x20]*+\z"))
    return when(is_integer, trim(text).try_cast("bigint"))


def file_name(uri: Column | str) -> Column:
    """Extract the percent-decoded file name from a URI."""
    name = substring_index(uri, "/", -1)
    return url_decode(replace(name, lit("+"), lit("%2B")))
