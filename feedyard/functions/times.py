"""Timestamp arithmetic, parsing and formatting that are independent of the session time zone.

Feeds store UTC as ``timestamp_ntz``. Spark's ``date_format`` and ``date_trunc`` convert such values through
the session time zone and shift those that fall in its daylight-saving gap, so they are avoided here.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Format options for CSV and JSON. Spark's defaults would truncate timestamps to milliseconds.
TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_EPOCH = datetime(1970, 1, 1)
_LENIENT_DATE_PATTERN = r"(?!0000)\d{4}-\d{1,2}-\d{1,2}"
_REPORT_TIME_PATTERN = (
    rf"^({_LENIENT_DATE_PATTERN})\s+((?:0?[1-9]|1[0-2]):[0-5]?\d)\s+[AaPp][Mm]\z"
)


def to_naive_utc(value: datetime) -> datetime:
    """Convert a timezone-aware datetime to naive UTC, as stored in the feeds. Naive values are unchanged."""
    return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal for a datetime normalised with ``to_naive_utc``."""
    return F.lit(to_naive_utc(value).isoformat()).cast("timestamp_ntz")


def floor_div(dividend: Column, divisor: int | Column) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.call_function("div", end - start, F.lit(timedelta(microseconds=1)))


def to_epoch_micros(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the Unix epoch."""
    return micros_between(timestamp_ntz_literal(_EPOCH), timestamp)


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a ``timestamp_ntz``. This is the inverse of ``to_epoch_micros``."""
    return F.timestamp_add("MICROSECOND", micros, timestamp_ntz_literal(_EPOCH))


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def to_local_date(micros: Column, time_zone: str) -> Column:
    """Convert epoch microseconds to the local date in ``time_zone``."""
    return _micros_to_date(_to_local_micros(micros, time_zone))


def local_midnight_micros(day: Column, time_zone: str) -> Column:
    """Return the start of ``day`` in ``time_zone`` as epoch microseconds."""
    wall_clock = F.timestamp_micros(F.unix_date(day).cast("long") * MICROS_PER_DAY)
    return F.unix_micros(F.to_utc_timestamp(wall_clock, time_zone))


def format_local_time(timestamp: Column, time_zone: str) -> Column:
    """Format a UTC timestamp as 12-hour local time in ``time_zone``, such as ``2024-11-03 01:30:00 AM``."""
    micros = _to_local_micros(to_epoch_micros(timestamp), time_zone)
    hour = F.pmod(floor_div(micros, MICROS_PER_HOUR), F.lit(24))
    minute = F.pmod(floor_div(micros, MICROS_PER_MINUTE), F.lit(60))
    second = F.pmod(floor_div(micros, MICROS_PER_SECOND), F.lit(60))
    padded_parts = [
        F.lpad(part.cast("string"), 2, "0")
        for part in ((hour + 11) % 12 + 1, minute, second)
    ]
    am_pm = F.when(hour < 12, " AM").otherwise(" PM")
    return F.concat(
        _micros_to_date(micros).cast("string"),
        F.lit(" "),
        F.concat_ws(":", *padded_parts),
        am_pm,
    )


def format_iso_timestamp(timestamp: Column, offset: str = "") -> Column:
    """Format a ``timestamp_ntz`` as ISO 8601 with six fractional digits, omitted if the fraction is zero."""
    text = F.replace(timestamp.cast("string"), F.lit(" "), F.lit("T"))
    width = F.greatest(F.length(text), F.instr(text, ".") + 6)
    return F.concat(F.rpad(text, width, "0"), F.lit(offset))


def parse_lenient_date(text: Column) -> Column:
    """Parse a year-month-day date with optional zero padding of the month and day, returning null if invalid."""
    return F.when(text.rlike(rf"^{_LENIENT_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_report_time(text: Column) -> Column:
    """A 12-hour time such as ``2024-6-3 9:05 am`` as ``timestamp_ntz``; null for any other text."""
    parsed = F.when(
        text.rlike(_REPORT_TIME_PATTERN),
        F.regexp_replace(text, _REPORT_TIME_PATTERN, "$1 $2"),
    ).try_cast("timestamp_ntz")
    is_pm = F.substring(text, -2, 1).isin("P", "p")
    hour_offset = 12 * (is_pm.cast("int") - (F.hour(parsed) == 12).cast("int"))
    return F.timestamp_add("HOUR", hour_offset, parsed)


def _to_local_micros(micros: Column, time_zone: str) -> Column:
    return F.unix_micros(F.from_utc_timestamp(F.timestamp_micros(micros), time_zone))


def _micros_to_date(micros: Column) -> Column:
    return F.date_from_unix_date(floor_div(micros, MICROS_PER_DAY).cast("int"))
