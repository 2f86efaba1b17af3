"""Hour and date ranges that a job processes. All timestamps are timezone-naive UTC."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.functions.times import date_literal, time_literal

HISTORY_START = datetime(2015, 1, 1)
ONE_HOUR = timedelta(hours=1)
ONE_DAY = timedelta(days=1)


@dataclass(frozen=True)
class Hours:
    """Whole hours from ``start`` (inclusive) to ``end`` (exclusive, or unbounded if ``None``)."""

    start: datetime = HISTORY_START
    end: datetime | None = None

    def __post_init__(self) -> None:
        for bound in filter(None, (self.start, self.end)):
            if bound.tzinfo or bound.minute or bound.second or bound.microsecond:
                raise ValueError(f"{bound} is not a full hour without a time zone")
        if self.end is not None and self.end <= self.start:
            raise ValueError(f"the end {self.end} is not after the start {self.start}")

    @classmethod
    def single(cls, hour: datetime) -> Hours:
        return cls(hour, hour + ONE_HOUR)

    @property
    def label(self) -> str:
        """A path-safe name for the range, such as ``2015022815-2015022816``."""
        return f"{self.start:%Y%m%d%H}-" + (
            f"{self.end:%Y%m%d%H}" if self.end else "open"
        )

    @property
    def days(self) -> Days:
        """The date range spanned by these hours."""
        return Days(
            self.start.date(), (self.end - ONE_HOUR).date() if self.end else None
        )

    def cover(self, timestamp: Column) -> Column:
        in_range = timestamp >= time_literal(self.start)
        return in_range & (timestamp < time_literal(self.end)) if self.end else in_range

    def cover_text(self, iso_string: Column) -> Column:
        """Like :meth:`cover`, for ISO strings, which sort chronologically and allow pushdown."""
        in_range = iso_string >= f"{self.start.isoformat()}Z"
        return (
            in_range & (iso_string < f"{self.end.isoformat()}Z")
            if self.end
            else in_range
        )


@dataclass(frozen=True)
class Days:
    """Dates from ``first`` to ``last`` inclusive, or just the subset listed in ``only``.

    A bound of ``None`` leaves that side unbounded.
    """

    first: date | None = None
    last: date | None = None
    only: frozenset[date] | None = None

    def __post_init__(self) -> None:
        if isinstance(self.first, datetime) or isinstance(self.last, datetime):
            raise TypeError("days are bounded by dates, not by times")
        if self.first and self.last and self.last < self.first:
            raise ValueError(
                f"the last day {self.last} is before the first day {self.first}"
            )

    @classmethod
    def single(cls, day: date) -> Days:
        return cls(day, day)

    @classmethod
    def listed(cls, days: set[date] | frozenset[date]) -> Days:
        return cls(min(days, default=None), max(days, default=None), frozenset(days))

    @classmethod
    def found_in(cls, df: DataFrame, column: str = "event_date") -> Days:
        """Collect the distinct dates of a date or timestamp column to the driver as a range."""
        days = df.select(col(column).cast("date")).dropna().distinct()
        return cls.listed({row[0] for row in days.collect()})

    def with_neighbours(self) -> Days:
        """Return the listed days plus the day before and after each of them."""
        ordinals = {
            day.toordinal() + offset for day in self.only for offset in (-1, 0, 1)
        }
        return Days.listed(
            {date.fromordinal(n) for n in ordinals if 0 < n <= date.max.toordinal()}
        )

    def __contains__(self, day: date) -> bool:
        if self.only is not None:
            return day in self.only
        return (self.first or day) <= day <= (self.last or day)

    def cover(self, day: Column) -> Column:
        if self.only is not None:
            return day.isin(
                [date_literal(listed_day) for listed_day in sorted(self.only)]
            )
        in_range = day >= date_literal(self.first) if self.first else lit(True)
        return in_range & (day <= date_literal(self.last)) if self.last else in_range

    def cover_time(self, timestamp: Column) -> Column:
        """Like :meth:`cover`, for timestamps, using literal bounds to allow data skipping."""
        in_range = (
            lit(True) if self.only is None else self.cover(timestamp.cast("date"))
        )
        if self.first:
            in_range &= timestamp >= time_literal(self.first)
        if self.last and self.last < date.max:
            in_range &= timestamp < time_literal(self.last + ONE_DAY)
        return in_range


ALL_HISTORY = Hours()
ALL_DAYS = Days()
