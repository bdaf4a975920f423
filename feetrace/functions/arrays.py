"""Aggregations over small arrays, such as weekly histories or histogram buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def collect_map(key: str, value: Column | str) -> Column:
    """Aggregate rows into a map. Each group must already have one row per `key`."""
    return F.map_from_entries(F.collect_list(F.struct(key, value)))


def array_sum(numbers: Column | str, kind: str = "long") -> Column:
    """Sum an array as data type `kind`, returning 0 for an empty array."""
    return F.aggregate(numbers, F.lit(0).cast(kind), lambda acc, x: acc + x)


def array_median(numbers: Column) -> Column:
    """Return the median of an array (mean of the middle two for even sizes), or null if empty."""
    sorted_values = F.sort_array(numbers)
    midpoint = (F.size(numbers) - 1) / 2
    lower, upper = (
        F.get(sorted_values, round_fn(midpoint).cast("int"))
        for round_fn in (F.floor, F.ceil)
    )
    return (lower + upper) / 2
