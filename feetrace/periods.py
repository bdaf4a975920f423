"""Audit periods: half-open UTC date ranges and weeks that start on Monday."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

WEEK = timedelta(days=7)


@dataclass(frozen=True)
class Period:
    """A UTC date range from `start` (inclusive) to `end` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"a period cannot end ({self.end}) before it starts ({self.start})"
            )

    @classmethod
    def week_of(cls, day: date) -> Period:
        """Return the Monday-to-Monday week that contains `day`."""
        monday = day - timedelta(days=day.weekday())
        return cls(monday, monday + WEEK)

    @property
    def label(self) -> str:
        """The period's folder name: `<start>_<end>`, or `<start>` if the bounds are equal."""
        if self.start == self.end:
            return self.start.isoformat()
        return f"{self.start.isoformat()}_{self.end.isoformat()}"

    @property
    def days(self) -> list[date]:
        """All dates in the period, in ascending order."""
        return [
            self.start + timedelta(days=n) for n in range((self.end - self.start).days)
        ]

    def weeks_earlier(self, weeks: int) -> Period:
        """Return this period shifted back by `weeks` weeks."""
        return Period(self.start - weeks * WEEK, self.end - weeks * WEEK)


def review_week(run_date: date) -> Period:
    """Return the week to review: the last complete week before `run_date`."""
    return Period.week_of(run_date).weeks_earlier(1)


def weeks_between(first: date, last: date) -> list[Period]:
    """Return all weeks from the week of `first` through the week of `last`, oldest first."""
    oldest = Period.week_of(first)
    newest = Period.week_of(last)
    if newest.start < oldest.start:
        raise ValueError(f"the last week ({last}) lies before the first ({first})")
    return [
        newest.weeks_earlier(n)
        for n in range((newest.start - oldest.start) // WEEK, -1, -1)
    ]
