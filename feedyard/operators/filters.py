"""Filter rows by date, lookback window or ref."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.functions.json_text import get_ref_type, extract_ref_id
from feedyard.functions.times import (
    to_naive_utc,
    timestamp_ntz_literal,
    parse_report_time,
)
from feedyard.operators.reshape import with_pushdown_barrier


@dataclass(frozen=True)
class TimeRange:
    """An inclusive time range from ``start`` to ``end``, open-ended if ``end`` is ``None``."""

    start: datetime
    end: datetime | None = None

    @property
    def days(self) -> tuple[date, date | None]:
        """The first and last UTC dates in the range."""
        return (
            to_naive_utc(self.start).date(),
            self.end and to_naive_utc(self.end).date(),
        )

    def touches(self, day: str) -> bool:
        """Return whether the UTC date partition ``day`` overlaps this range. Years after 9999 have a ``+`` prefix."""
        start_date, end_date = self.days
        try:
            return start_date <= date.fromisoformat(day) <= (end_date or date.max)
        except ValueError:
            return end_date is None and day.startswith("+")

    def cut(self, df: DataFrame, time_column: str) -> DataFrame:
        return filter_time_window(df, time_column, self.start, self.end)


def filter_by_date(
    df: DataFrame, date_column: str, day: date, columns: Sequence[str]
) -> DataFrame:
    """Select ``columns`` from the rows where ``date_column`` equals ``day``."""
    return df.where(F.col(date_column) == F.lit(day.isoformat()).cast("date")).select(
        *columns
    )


def filter_time_window(
    df: DataFrame, time_column: str, start: datetime, end: datetime | None = None
) -> DataFrame:
    """Keep rows between ``start`` and the optional ``end``, inclusive. Rows with a null timestamp are dropped."""
    filtered = df.where(F.col(time_column) >= timestamp_ntz_literal(start))
    return (
        filtered
        if end is None
        else filtered.where(F.col(time_column) <= timestamp_ntz_literal(end))
    )


def filter_lookback_window(
    df: DataFrame,
    time_column: str,
    as_of: datetime,
    lookback: timedelta,
    *,
    bounded: bool = True
) -> DataFrame:
    """Keep rows in the ``lookback`` window ending at ``as_of``. If ``bounded`` is false, keep later rows too."""
    return filter_time_window(
        df, time_column, as_of - lookback, as_of if bounded else None
    )


def with_report_time(df: DataFrame, column: str, output_column: str) -> DataFrame:
    """Parse the 12-hour timestamp string in ``column`` into ``output_column``, dropping rows that fail to parse."""
    return with_pushdown_barrier(
        df, {output_column: parse_report_time(F.col(column))}
    ).where(F.col(output_column).isNotNull())


def filter_recently_updated(
    df: DataFrame, column: str, as_of: datetime, days: int | None = None
) -> DataFrame:
    """Keep rows whose 12-hour timestamp string is valid and, if ``days`` is given, at most that many days old."""
    parsed = with_report_time(df, column, "_updated")
    if days is not None:
        parsed = filter_lookback_window(
            parsed, "_updated", as_of, timedelta(days=days), bounded=False
        )
    return parsed.drop("_updated")


def filter_known_refs(df: DataFrame, column: str, sentinel: str) -> DataFrame:
    """Keep rows whose ref is a JSON object with an ID other than ``sentinel``. Plain string refs are always dropped."""
    ref = F.col(column)
    return df.where(
        (get_ref_type(ref) == "object") & ~extract_ref_id(ref).eqNullSafe(sentinel)
    )
