"""Report periods: inclusive ``[date_from, date_to]`` day ranges."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    date_from: dt.date
    date_to: dt.date

    @staticmethod
    def of(date_from: str | dt.date, date_to: str | dt.date) -> "Period":
        f = dt.date.fromisoformat(date_from) if isinstance(date_from, str) else date_from
        t = dt.date.fromisoformat(date_to) if isinstance(date_to, str) else date_to
        if t < f:
            raise ValueError(f"period ends before it starts: {f} .. {t}")
        return Period(f, t)

    @property
    def diff_days(self) -> int:
        """``date_to - date_from`` in days; it decides the intake-fee rule."""
        return (self.date_to - self.date_from).days

    @property
    def n_days(self) -> int:
        """Number of calendar days in the period, both ends included."""
        return self.diff_days + 1

    def lo(self) -> Column:
        return F.lit(self.date_from)

    def hi(self) -> Column:
        return F.lit(self.date_to)

    def contains(self, day: Column | str) -> Column:
        c = F.col(day) if isinstance(day, str) else day
        return c.between(self.lo(), self.hi())

    def within(self, start: Column | str, end: Column | str) -> Column:
        """True for intervals that lie wholly inside the period."""
        s = F.col(start) if isinstance(start, str) else start
        e = F.col(end) if isinstance(end, str) else end
        return (s >= self.lo()) & (e <= self.hi())

    @property
    def label(self) -> str:
        return f"{self.date_from.isoformat()}_{self.date_to.isoformat()}"


# The report periods a run covers unless told otherwise: the current period and
# the past week it is compared with.
CURRENT = Period(dt.date(2025, 1, 1), dt.date(2025, 5, 18))
PAST = Period(dt.date(2025, 5, 12), dt.date(2025, 5, 18))

# First day of the daily stock calendar.
STOCK_CALENDAR_START = dt.date(2024, 1, 1)
