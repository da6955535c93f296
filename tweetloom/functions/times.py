"""Tweet timestamp helpers. Days, weeks and hours use UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    lit,
    regexp_extract,
    timestamp_seconds,
    trunc,
    try_to_timestamp,
    unix_seconds,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# `created_at` looks like "Mon Jan 02 15:04:05 +0000 2023". The redundant weekday is ignored.
_CREATED_AT_SHAPE = (
    r"\A[A-Za-z]{3} ([A-Z][a-z]{2} \d\d \d\d:\d\d:\d\d [+-]\d{4} \d{4})\z"
)
_CREATED_AT_FORMAT = "MMM dd HH:mm:ss Z yyyy"


def parse_created_at(text: Column | str) -> Column:
    """Parse a `created_at` string as a timestamp; return null for an invalid format or date."""
    timestamp_str = regexp_extract(text, _CREATED_AT_SHAPE, 1)
    return try_to_timestamp(timestamp_str, lit(_CREATED_AT_FORMAT))


def period_index(instant: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of length `seconds` since the Unix epoch."""
    return floor(unix_seconds(instant) / seconds)


def utc_hour(instant: Column | str) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return timestamp_seconds(period_index(instant, HOUR) * HOUR)


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    return date_from_unix_date(period_index(instant, DAY).cast("int"))


def utc_week(instant: Column | str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return trunc(utc_day(instant), "week")


def utc_text(instant: Column | str) -> Column:
    """Format the timestamp in UTC with second precision, e.g. "2023-01-02 15:04:05"."""
    elapsed = expr("INTERVAL '1' SECOND") * unix_seconds(instant)
    return (expr("TIMESTAMP_NTZ '1970-01-01'") + elapsed).cast("string")
