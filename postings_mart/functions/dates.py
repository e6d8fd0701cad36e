"""UTC date and timestamp expressions, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIME_PATTERN = r"[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?"
_SUPPORTED_DATE_PATTERN = rf"^({_YEAR_PATTERN}(-\d\d-\d\d|\d{{4}})({_TIME_PATTERN})?|\d\d?/\d\d?/{_YEAR_PATTERN})\z"
_UTC_OFFSET_PATTERN = r"[+-]\d\d:\d\d$"

# Normalize every supported format to year-month-day plus a time with seconds, treated as UTC.
_NORMALIZATION_RULES = (
    (rf"Z$|{_UTC_OFFSET_PATTERN}", ""),
    (r"^(\d+)/(\d+)/(\d+)", "$3-$2-$1"),
    (r"^(\d{4})(\d\d)(\d\d)", "$1-$2-$3"),
    (r"^[\d-]+$", "$0T00:00"),
    (r"[T ]\d\d:\d\d(?!:)", "$0:00"),
    (r"\d$", "$0Z"),
)


def parse_instant(text: Column) -> Column:
    """Parse an ISO date with an optional time, or a day-first date, as a timestamp. Return null for other input.

    The offset defaults to UTC and is subtracted manually because Spark's parser only supports up to 18 hours.
    """
    normalized = text
    for pattern, replacement in _NORMALIZATION_RULES:
        normalized = F.regexp_replace(normalized, pattern, replacement)
    offset = F.coalesce(
        F.regexp_substr(text, F.lit(_UTC_OFFSET_PATTERN)), F.lit("00:00")
    ).try_cast("interval hour to minute")
    offset_micros = offset.cast("bigint") * 60_000_000
    return F.when(
        text.rlike(_SUPPORTED_DATE_PATTERN),
        F.timestamp_micros(
            F.unix_micros(normalized.try_cast("timestamp_ltz")) - offset_micros
        ),
    )


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's week in UTC."""
    return F.trunc(utc_date(timestamp), "week")


def is_expired(expires_at: Column, now: Column | datetime) -> Column:
    """Return whether `expires_at` is before `now`. A posting with a null expiry never expires."""
    return expires_at.isNotNull() & (expires_at < F.lit(now))
