"""Parse, format and bucket timestamps as epoch milliseconds, always in UTC."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

# Spark's cast alone would also accept date-only strings, zone offsets and surrounding whitespace.
_UTC_INSTANT = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,9})?Z\z"


def epoch_ms(dt: datetime) -> int:
    """Convert a timezone-aware datetime to epoch milliseconds, rounding down."""
    return (dt - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(milliseconds=1)


def parse_instant(text: Column) -> Column:
    """Parse `yyyy-MM-ddTHH:mm:ss[.fraction]Z`, floored to epoch milliseconds; null if invalid."""
    return F.when(text.rlike(_UTC_INSTANT), F.unix_millis(text.try_cast("timestamp")))


def format_instant(ms: Column) -> Column:
    """Format epoch milliseconds as `yyyy-MM-ddTHH:mm:ss.SSSZ`, omitting a `.000` fraction."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    ts_text = F.timestamp_add("SECOND", _whole(ms, SECOND_MS), epoch).cast("string")
    millis = F.lpad(F.pmod(ms, SECOND_MS).cast("string"), 3, "0")
    iso_text = F.concat(
        F.replace(ts_text, F.lit(" "), F.lit("T")), F.lit("."), millis, F.lit("Z")
    )
    return F.replace(iso_text, F.lit(".000Z"), F.lit("Z"))


def floor_to(ms: Column, step_ms: int) -> Column:
    """Floor epoch milliseconds to a multiple of `step_ms`, including for times before 1970."""
    return ms - F.pmod(ms, step_ms)


def utc_date(ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC calendar date."""
    return F.date_from_unix_date(_whole(ms, DAY_MS).cast("int"))


def utc_monday(ms: Column) -> Column:
    """Return the Monday that starts the UTC week containing `ms`."""
    return F.trunc(utc_date(ms), "week")


def _whole(ms: Column, step_ms: int) -> Column:
    return F.call_function("div", floor_to(ms, step_ms).cast("long"), F.lit(step_ms))
