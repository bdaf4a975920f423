"""Date and time expressions. Timestamps are TIMESTAMP_NTZ, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from feetrace.periods import Period

UTC = timedelta(0)


def midnight(day: date) -> Column:
    """Return the start of `day` as a timestamp literal that supports predicate pushdown."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def date_literal(day: date) -> Column:
    """Return `day` as a date literal."""
    return F.lit(day.isoformat()).cast("date")


def period_dates(period: Period) -> Column:
    """Return an array of the dates in `period`, which must not be empty."""
    return F.sequence(date_literal(period.start), date_literal(period.days[-1]))


def period_start_dates(periods: Iterable[Period]) -> Column:
    """Return an array of the start dates of `periods`."""
    return F.array(*(date_literal(period.start) for period in periods))


def in_period(ts: Column, period: Period) -> Column:
    """Check whether `ts` is within `period` (start inclusive, end exclusive)."""
    return (ts >= midnight(period.start)) & (ts < midnight(period.end))


def week_start(ts: Column) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return F.trunc(ts.cast("date"), "week")


def review_week_bounds(run_date: Column) -> tuple[Column, Column]:
    """Return the start and exclusive end of the last complete week as of `run_date`."""
    end = week_start(run_date)
    return F.date_sub(end, 7), end


def period_label(start: Column, end: Column) -> Column:
    """Build the equivalent of `Period.label` from two date columns."""
    return F.concat_ws(
        "_", start.cast("string"), F.when(end != start, end.cast("string"))
    )


def shift_timezone(
    ts: Column, source_offset: timedelta, target_offset: timedelta
) -> Column:
    """Convert a local timestamp from one fixed UTC offset to another."""
    return (
        ts
        if source_offset == target_offset
        else ts + F.lit(target_offset - source_offset)
    )


def parse_timestamp(value: Column) -> Column:
    """Cast a source value, possibly a string, to a timestamp so that it sorts chronologically."""
    return value.cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end`, truncating fractional seconds."""
    return (end - start).cast("long")
