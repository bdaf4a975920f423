"""Drill down from a report line to the underlying subscriber rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feetrace.columns import COUNTRY, SERVICE_FIELDS
from feetrace.functions.cells import is_integer

_NUM_TEXT_FIELDS = len(SERVICE_FIELDS) - 1


def drill_down(
    subscribers: DataFrame, country: str, selector: Mapping[str, object]
) -> DataFrame:
    """Filter subscribers by `country` and by each service column present in `selector`.

    Other entries are ignored, so a full report row can be used as the selector.
    """
    condition = F.col(COUNTRY) == country
    for name in SERVICE_FIELDS:
        if name in selector:
            condition &= F.col(name) == F.lit(selector[name]).try_cast(
                subscribers.schema[name].dataType
            )
    return subscribers.filter(condition)


def parse_selectors(lines: DataFrame) -> DataFrame:
    """Parse pasted report lines into service `fields`, setting `problem` for invalid lines.

    Each line holds the leading service columns, separated by tabs. Any extra cells are ignored.
    """
    cells = F.split("line", "\t")
    frequency = F.get(cells, _NUM_TEXT_FIELDS)
    normalized_frequency = F.coalesce(
        frequency.try_cast("int").cast("string"), frequency
    )
    problem = (
        F.when(F.col("line").isNull(), "no_line")
        .when(F.col(COUNTRY).isNull(), "no_country")
        .when(~is_integer(frequency), "frequency_not_an_integer")
    )
    fields = F.array_compact(
        F.array_append(F.slice(cells, 1, _NUM_TEXT_FIELDS), normalized_frequency)
    )
    return lines.withColumns({"fields": fields, "problem": problem})


def drill_down_batch(subscribers: DataFrame, selectors: DataFrame) -> DataFrame:
    """Return the subscribers matching each valid line from `parse_selectors`, with its `line_id`.

    Each row is exploded once per possible prefix length, regardless of the number of selectors.
    """
    valid_selectors = selectors.filter(F.col("problem").isNull()).select(
        "line_id", COUNTRY, "fields"
    )
    values = [F.col(name).cast("string") for name in SERVICE_FIELDS]
    prefixes = F.array(*(F.array(*values[: n + 1]) for n in range(len(values))))
    return (
        subscribers.withColumn("fields", F.explode(prefixes))
        .join(valid_selectors, [COUNTRY, "fields"])
        .select("line_id", *subscribers.columns)
    )
