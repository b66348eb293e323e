"""Extract months and hours from dump and feed dates, independently of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    find_in_set,
    format_string,
    isnull,
    lit,
    regexp_like,
    regexp_substr,
    rtrim,
    substring,
    substring_index,
    timestamp_add,
    try_make_timestamp_ntz,
    when,
)

UNKNOWN = "unknown"

# Feed timestamps look like "Thu Jan 02 06:01:15 +0000 2020" and always use English month names.
MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
_FEED_TIMESTAMP_PATTERN = rf"\A[A-Z][a-z]{{2}} (?:{'|'.join(MONTH_NAMES)}) \d\d \d\d:\d\d:\d\d [+-]\d{{4}} \d{{4}}\z"
_WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
# Maximum UTC offset accepted by Java and Spark, in the feed's HHmm format.
_MAX_OFFSET = 1800


def month_bucket(
    date: Column | str, null_label: str = "null", bad_label: str = UNKNOWN
) -> Column:
    """Truncate ``a-b-c`` to ``a-b``, ignoring trailing dashes. Date values are not validated."""
    trimmed = rtrim(date, lit("-"))
    return (
        when(isnull(date), null_label)
        .when(trimmed.rlike(r"\A[^-]*-[^-]*-[^-]*\z"), substring_index(trimmed, "-", 2))
        .otherwise(bad_label)
    )


def first_period(time: Column | str) -> Column:
    """Extract the first substring formatted like ``2020-01``, or null if there is no match."""
    return regexp_substr(time, lit(r"\d{4}-\d\d"))


def creation_month(date: Column | str) -> Column:
    """Return ``yyyy-MM`` for a date in the dump or feed format, otherwise ``unknown``."""
    feed_month = format_string(
        "%s-%02d", substring(date, 27, 4), _feed_month_number(date)
    )
    return (
        when(regexp_like(date, lit(r"\A\d{4}-\d\d-\d\d")), substring(date, 1, 7))
        .when(regexp_like(date, lit(_FEED_TIMESTAMP_PATTERN)), feed_month)
        .otherwise(UNKNOWN)
    )


def feed_hour(time: Column | str) -> Column:
    """The UTC hour of a feed time, like ``2020-01-02 06:00``; null unless it is a real time.

    It must name a weekday, though not necessarily that of its date.
    """

    def int_at(start: int, length: int = 2) -> Column:
        return substring(time, start, length).try_cast("int")

    local_ts = try_make_timestamp_ntz(
        int_at(27, 4),
        _feed_month_number(time),
        int_at(9),
        int_at(12),
        int_at(15),
        int_at(18),
    )
    sign = when(substring(time, 21, 1) == "-", 1).otherwise(-1)
    utc_ts = timestamp_add("MINUTE", sign * (int_at(22) * 60 + int_at(24)), local_ts)
    well_formed = regexp_like(time, lit(_FEED_TIMESTAMP_PATTERN)) & substring(
        time, 1, 3
    ).isin(*_WEEKDAYS)
    in_range = (int_at(18) < 60) & (int_at(22, 4) <= _MAX_OFFSET) & (int_at(24) < 60)
    hour = concat(substring(utc_ts.cast("string"), 1, 13), lit(":00"))
    return when(well_formed & in_range, hour)


def _feed_month_number(time: Column | str) -> Column:
    return find_in_set(substring(time, 5, 3), lit(",".join(MONTH_NAMES)))
