"""Event-time expressions. All use UTC, regardless of the session or system time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyline.functions.columns import ColumnOrName, as_column

HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY

# Sales timestamp format: yyyy-MM-dd HH:mm:ss.ffffff. The capture group excludes fractional seconds.
TIME_PATTERN = r"(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\.\d{6}"

# The last second of the year 0, which Spark accepts although the calendar has no such year.
_END_OF_YEAR_ZERO = -62_135_596_801


def _epoch_ntz() -> Column:
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'")


def epoch_seconds(timestamp_ntz: ColumnOrName) -> Column:
    """Convert a timestamp without time zone, interpreted as UTC, to fractional epoch seconds."""
    return (as_column(timestamp_ntz) - _epoch_ntz()).cast("decimal(20,6)")


def extract_epoch_seconds(text: ColumnOrName) -> Column:
    """Parse the first `TIME_PATTERN` match in `text` as integer epoch seconds. Return null if missing or invalid."""
    timestamp_ntz = F.regexp_extract(text, TIME_PATTERN, 1).try_cast("timestamp_ntz")
    seconds = (timestamp_ntz - _epoch_ntz()).cast("long")
    lower_bound = F.lit(_END_OF_YEAR_ZERO)
    return F.nullif(F.greatest(seconds, lower_bound), lower_bound)


def event_time(text: ColumnOrName, fallback: Column | None = None) -> Column:
    """Return `extract_epoch_seconds` as a timestamp, or `fallback` (e.g. arrival time) if there is no valid time."""
    timestamp = F.timestamp_seconds(extract_epoch_seconds(text))
    return timestamp if fallback is None else F.coalesce(timestamp, fallback)


def timestamp_literal(text: str) -> Column:
    """Build a timestamp literal from 'now' or an ISO string (UTC by default). It is stable across jobs and retries."""
    parsed = (
        datetime.now(timezone.utc) if text == "now" else datetime.fromisoformat(text)
    )
    return F.timestamp_seconds(
        F.lit(int(parsed.replace(tzinfo=parsed.tzinfo or timezone.utc).timestamp()))
    )


def leading_date(text: ColumnOrName) -> Column:
    """Parse the text before the first space as a strict yyyy-MM-dd date. Return null if invalid."""
    return F.regexp_extract(text, r"\A((?!0000)\d{4}-\d{2}-\d{2})(?: |\z)", 1).try_cast(
        "date"
    )


def period_number(timestamp: ColumnOrName, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: ColumnOrName, period_seconds: int) -> Column:
    """Round a timestamp down to a multiple of `period_seconds` since the Unix epoch."""
    return F.timestamp_seconds(
        period_number(timestamp, period_seconds) * period_seconds
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(date, "week")


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as an ISO 8601 string in UTC, e.g. 2024-03-25T08:30:00."""
    timestamp_ntz = _epoch_ntz() + F.unix_seconds(timestamp).cast("interval second")
    return F.replace(timestamp_ntz.cast("string"), F.lit(" "), F.lit("T"))
