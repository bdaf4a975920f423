"""The four source extracts used by a review, and the jobs that snapshot them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feetrace.operators import attempts
from feetrace.operators.schedules import project_schedules
from feetrace.operators.subscribers import (
    DIMENSIONS,
    normalize_platform_a_subscribers,
    normalize_platform_b_subscribers,
)
from feetrace.periods import Period
from feetrace.settings import DEFAULTS, Settings
from feetrace.sources.databases import DatabaseTable
from feetrace.sources.parameterized import scan_parameterized
from feetrace.sources.tables import Source, Tables, open_tables
from feetrace.sources.warehouse import scan_in_warehouse
from feetrace.storage.paths import Folder, folder_name
from feetrace.storage.scratch import resolve_output_folder
from feetrace.storage.snapshots import ExtractStore, Snapshot

# Covers a single week, a longer period, and a SQL injection attempt in the country parameter.
EXAMPLE_BINDINGS = (
    ("MY", DEFAULTS.week),
    ("BE", Period(date(2023, 12, 20), date(2024, 1, 3))),
    ("MY' OR 'x'='x", DEFAULTS.week),
)


def _extract_platform_a(tables: Tables, period: Period | None) -> DataFrame:
    return normalize_platform_a_subscribers(
        tables.during("a_account", period), tables["a_service"], period
    )


def _extract_platform_b(tables: Tables, period: Period | None) -> DataFrame:
    dimensions = {name: tables[f"b_{name}"] for name in DIMENSIONS}
    return normalize_platform_b_subscribers(
        tables.during("b_subscription", period), dimensions, period
    )


def _extract_schedules(tables: Tables, _period: Period | None) -> DataFrame:
    return project_schedules(tables["a_sub_schedule"])


def _extract_attempts(tables: Tables, period: Period) -> DataFrame:
    if (grouped := tables.grouped_attempts(period)) is not None:
        return grouped
    billable = attempts.filter_billable_attempts(
        tables.during("billing_transactions", period), period
    )
    return attempts.attempts_per_user(billable)


# Maps each extract name to its builder, which reads the source tables for a period or all time.
EXTRACTS = {
    "platform_a": _extract_platform_a,
    "platform_b": _extract_platform_b,
    "schedules": _extract_schedules,
    "attempts": _extract_attempts,
}


def open_extract_store(
    spark: SparkSession, output: Folder | None = None
) -> ExtractStore:
    """Open the extract store under the output folder."""
    return ExtractStore(resolve_output_folder(spark, output) / "extracts")


def snapshot_extract(
    store: ExtractStore,
    name: str,
    tables: Tables,
    period: Period,
    countries: Sequence[str] | None = None,
    refresh: bool = False,
) -> Snapshot:
    """Fetch the named extract from `store`, building any missing data from `tables`."""
    sort_order = attempts.attempt_sort_order() if name == "attempts" else ()
    build = partial(EXTRACTS[name], tables, period)
    return store.fetch(name, period, build, countries, refresh, sort_order)


def _saved(
    name: str,
    spark: SparkSession,
    source: Source,
    settings: Settings,
    output: Folder | None,
) -> DataFrame:
    store = open_extract_store(spark, output)
    return snapshot_extract(store, name, open_tables(spark, source), settings.week).rows


def platform_a_extract(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: Folder | None = None,
) -> DataFrame:
    """Save and return platform A's subscriptions that were active all week, with UTC timestamps."""
    return _saved("platform_a", spark, source, settings, output)


def platform_b_extract(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: Folder | None = None,
) -> DataFrame:
    """Save and return platform B's subscriptions active all week, joined to their dimensions."""
    return _saved("platform_b", spark, source, settings, output)


def schedule_extract(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: Folder | None = None,
) -> DataFrame:
    """Save and return all of platform A's billing schedules as of the review."""
    return _saved("schedules", spark, source, settings, output)


def attempts_per_user(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: Folder | None = None,
) -> DataFrame:
    """Save and return the week's billing attempt counts by identity, route and service."""
    return _saved("attempts", spark, source, settings, output)


def parameterized_extract(
    spark: SparkSession,
    source: Source,
    bindings: Sequence[tuple[str, Period]] = EXAMPLE_BINDINGS,
    extract: str = "attempts_per_user",
) -> DataFrame:
    """Run a SQL extract for each (country, period) pair and union the results.

    The `binding` column holds the 1-based index of the pair.
    """
    tables = open_tables(spark, source)
    results = (
        scan_parameterized(spark, tables, extract, *binding).select(
            F.lit(i).alias("binding"), "*"
        )
        for i, binding in enumerate(bindings, start=1)
    )
    return reduce(DataFrame.unionByName, results)


def save_warehouse_extract(
    spark: SparkSession,
    warehouse: DatabaseTable,
    extract: str,
    countries: Sequence[str],
    period: Period,
    output: Folder | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Run a stored or inline extract in the warehouse and save it by country and period."""
    build = partial(scan_in_warehouse, spark, warehouse, extract, countries, period)
    name = f"warehouse/{folder_name(extract)}"
    return (
        open_extract_store(spark, output)
        .fetch(name, period, build, countries, refresh)
        .rows
    )
