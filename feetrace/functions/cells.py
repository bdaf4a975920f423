"""Parsers for manually entered text: blank cells, dirty numerics and comma-separated lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feetrace.columns import NOT_SET

# Validate first: a plain cast would also accept 'NaN', 'Infinity', '1d' and hexadecimal strings.
_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_COUNT_PATTERN = r"\A *[0-9]{1,9} *\z"


def is_blank(text: Column) -> Column:
    """Check whether `text` is null or empty. Whitespace does not count as blank."""
    return text.isNull() | (text == "")


def fill_blank(text: Column, fill_value: str) -> Column:
    """Replace null or empty `text` with `fill_value`."""
    return F.when(text != "", text).otherwise(fill_value)


def is_integer(text: Column) -> Column:
    """Check whether `text` is an optionally signed integer, ignoring surrounding spaces."""
    return text.rlike(_INTEGER_PATTERN)


def parse_count(text: Column) -> Column:
    """Parse an unsigned integer of up to nine digits, returning null for anything else."""
    return F.when(text.rlike(_COUNT_PATTERN), text.try_cast("int"))


def parse_threshold(text: Column) -> Column:
    """Parse a number such as ' 7 ' or '-1.0', returning null for input such as '?' or '3-5'."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_bound(text: Column) -> Column:
    """Parse an attempt limit. Negative values mean no limit and become null."""
    threshold = parse_threshold(text)
    return F.when(threshold >= 0, threshold)


def billing_frequency(billing_days: Column) -> Column:
    """Count expected weekly attempts: one per list entry, including empty and duplicate ones."""
    return F.when(billing_days.isNull(), NOT_SET).otherwise(
        F.size(F.split(billing_days, ","))
    )


def bills_on(billing_days: Column, day: Column) -> Column:
    """Check whether `billing_days` (1 is Monday, 7 is Sunday) contains the weekday of `day`."""
    weekdays = F.transform(F.split(billing_days, ","), lambda entry: F.trim(entry))
    return F.array_contains(weekdays, (F.weekday(day) + 1).cast("string"))
