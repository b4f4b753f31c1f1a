"""The date range that a report covers."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``start`` to ``end``, or an empty range if both are None.

    The bounds of an empty period are null literals, so every filter and generator built from
    them yields no rows and callers need no special case.
    """

    start: dt.date | None = None
    end: dt.date | None = None

    def __post_init__(self) -> None:
        if (self.start is None) != (self.end is None) or (
            self and self.start > self.end
        ):
            raise ValueError(f"{self.start} to {self.end} is not a period")

    def __bool__(self) -> bool:
        return self.start is not None

    @classmethod
    def covering(
        cls, df: DataFrame, start_col: str = "date", end_col: str | None = None
    ) -> Period:
        """Return the period from the minimum ``start_col`` to the maximum ``end_col`` in ``df``."""
        return cls(*df.agg(F.min(start_col), F.max(end_col or start_col)).first())

    @classmethod
    def following(cls, day: dt.date | None, n_days: int) -> Period:
        """Return the period of ``n_days`` days starting the day after ``day``."""
        if day is None or n_days < 1:
            return cls()
        return cls(day + dt.timedelta(1), day + dt.timedelta(n_days))

    @classmethod
    def from_texts(cls, bounds: list[str]) -> Period:
        return cls(*map(dt.date.fromisoformat, bounds))

    def to_texts(self) -> list[str]:
        return [self.start.isoformat(), self.end.isoformat()] if self else []

    @property
    def n_days(self) -> int:
        return (self.end - self.start).days + 1 if self else 0

    @property
    def first(self) -> Column:
        return F.lit(self.start).cast("date")

    @property
    def last(self) -> Column:
        return F.lit(self.end).cast("date")

    def widened(self, before: int = 0, after: int = 0) -> Period:
        if not self:
            return self
        return Period(self.start - dt.timedelta(before), self.end + dt.timedelta(after))

    def within(
        self, start: dt.date | None = None, end: dt.date | None = None
    ) -> Period:
        """Return this period clipped to the given bounds."""
        if not self:
            return self
        start = max(self.start, start or self.start)
        end = min(self.end, end or self.end)
        return Period(start, end) if start <= end else Period()

    def joined(self, other: Period) -> Period:
        """Return the shortest period that covers both this period and ``other``."""
        if not (self and other):
            return self or other
        return Period(min(self.start, other.start), max(self.end, other.end))

    def after(self, day: dt.date) -> Period:
        return self.within(start=day + dt.timedelta(1))

    def contains(self, date_col: str = "date") -> Column:
        return F.col(date_col).between(self.first, self.last)

    def lacks(self, date_col: str = "date") -> Column:
        return ~self.contains(date_col) if self else F.lit(True)

    def overlaps(self, start_col: str, end_col: str) -> Column:
        return (F.col(start_col) <= self.last) & (F.col(end_col) >= self.first)

    def days(self) -> Column:
        """Return all dates in the period as an array column."""
        return F.sequence(self.first, self.last)

    def spine(self, spark: SparkSession) -> DataFrame:
        """Build a date spine with one row per day in the ``date`` column."""
        offsets = spark.range(self.n_days, numPartitions=1)
        return offsets.select(
            F.date_add(self.first, F.col("id").cast("int")).alias("date")
        )

    def spread(self, df: DataFrame, start_col: str, end_col: str) -> DataFrame:
        """Explode each row's interval into one row per ``date`` within the period.

        The interval is clipped before it is exploded, so even an open-ended interval produces
        at most one row per day of the period.
        """
        overlap_dates = F.sequence(
            F.greatest(start_col, self.first), F.least(end_col, self.last)
        )
        return df.filter(self.overlaps(start_col, end_col)).withColumn(
            "date", F.explode(overlap_dates)
        )
