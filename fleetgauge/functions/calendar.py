"""Date and time helpers for timezone-naive timestamps, independent of the session time zone."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range. A bound of ``None`` leaves that side unbounded."""

    first_day: date | None = None
    last_day: date | None = None

    def of(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``date`` is in range, allowing partition pruning on a store."""
        if self.first_day:
            df = df.filter(F.col("date") >= self.first_day)
        if self.last_day:
            df = df.filter(F.col("date") <= self.last_day)
        return df


ALL_DATES = DateRange()


def with_date(df: DataFrame, timestamp_col: str = "ts") -> DataFrame:
    """Add a ``date`` column derived from a timestamp column."""
    return df.withColumn("date", F.col(timestamp_col).cast("date"))


def collect_distinct_dates(df: DataFrame) -> list[date]:
    """Collect distinct ``date`` values in ascending order. At most one row per day reaches the driver."""
    return sorted(row.date for row in df.select("date").distinct().collect())


def truncate_timestamp(unit: str, timestamp_col: str = "ts") -> Column:
    """Truncate a timestamp to the ``"minute"`` or ``"hour"``. Rows with a null timestamp are dropped.

    Avoids ``date_trunc``, which converts through the session time zone and shifts timestamps that
    fall in a daylight saving gap.
    """
    return F.window(timestamp_col, f"1 {unit}")["start"]


def week_start(date_col: str = "date") -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date_col, "week")


def explode_trailing_windows(date_col: str, window_days: int) -> Column:
    """Explode a date into the end dates of all trailing windows of ``window_days`` days that contain it."""
    return F.explode(
        F.array(*(F.date_add(date_col, offset) for offset in range(window_days)))
    )
