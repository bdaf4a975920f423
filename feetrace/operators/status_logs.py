"""Derive each subscription's active periods from the platforms' status logs.

A subscription row shows only its current state, while the log also shows pauses and reactivations.
One subscription can account for much of a log, so its entries are never processed in a single task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feetrace.columns import COUNTRY, PLATFORM_B
from feetrace.functions.dates import UTC, midnight, shift_timezone
from feetrace.operators.ordered import find_adjacent_pairs
from feetrace.operators.skew import find_salt, join_lookup
from feetrace.operators.subscribers import LIFECYCLE_A, LIFECYCLE_B, Lifecycle
from feetrace.storage.scratch import pin_as_table

# Platform A's ids are scoped to a country. Platform B's are global, and its log has no country.
_LOG_KEY = ["id_space", "accountid"]


def normalize_platform_a_log(history: DataFrame) -> DataFrame:
    """Normalize platform A's status log to the common schema, with timestamps in UTC."""
    return _normalize_log(history, _platform_a_id_space(), "accountid", LIFECYCLE_A)


def normalize_platform_b_log(history: DataFrame) -> DataFrame:
    """Normalize platform B's status log to the common schema."""
    return _normalize_log(history, F.lit(PLATFORM_B), "subscription_id", LIFECYCLE_B)


def join_active_periods(spans: DataFrame, status_log: DataFrame) -> DataFrame:
    """Join `spans` to their active periods in `status_log`, adding `active_from` and `active_to`.

    A period runs from an active entry to the next inactive one, or is open-ended. Entries with the
    same timestamp are deduplicated, keeping the highest `change_id`. Subscriptions with no log
    entries fall back to their own `createdate` and `ended_at`.
    """
    entries = pin_as_table(
        status_log.groupBy(*_LOG_KEY, "changed_at").agg(
            F.max_by("active", "change_id").alias("active")
        )
    )
    status_changed = F.col("active") != F.coalesce("previous_active", F.lit(False))
    transitions = find_adjacent_pairs(
        entries, _LOG_KEY, ["changed_at", "active"], status_changed
    )
    # Sort newest first, so the transition preceding an activation is the one that ends its period.
    age = midnight(date(1970, 1, 1)) - F.col("changed_at")
    with_age = transitions.select(*entries.columns, age.alias("age"))
    activations = find_adjacent_pairs(
        with_age, _LOG_KEY, ["age", "changed_at"], F.col("active")
    )
    periods = activations.withColumnsRenamed(
        {"changed_at": "active_from", "previous_changed_at": "active_to"}
    )

    id_space = F.when(F.col("platform") == PLATFORM_B, PLATFORM_B).otherwise(
        _platform_a_id_space()
    )
    subscriptions = spans.withColumn("id_space", id_space)
    salt = find_salt(entries, _LOG_KEY, spread_by=["active_from"])
    logged_periods = join_lookup(periods, subscriptions, _LOG_KEY, "inner", salt)
    unmatched = subscriptions.join(
        entries.select(_LOG_KEY).distinct(), _LOG_KEY, "left_anti"
    )
    fallback_periods = unmatched.withColumns(
        {"active_from": F.col("createdate"), "active_to": F.col("ended_at")}
    )
    columns = [*spans.columns, "active_from", "active_to"]
    return logged_periods.select(columns).union(fallback_periods.select(columns))


def covers_interval(start: Column, end: Column) -> Column:
    """Check if a row's active period began before `start` and lasted at least until `end`."""
    return (F.col("active_from") < start) & (F.coalesce("active_to", end) >= end)


def _platform_a_id_space() -> Column:
    return F.concat(F.lit("a:"), COUNTRY)


def _normalize_log(
    history: DataFrame, id_space: Column, id_col: str, lifecycle: Lifecycle
) -> DataFrame:
    return history.select(
        id_space.alias("id_space"),
        F.col(id_col).cast("string").alias("accountid"),
        shift_timezone(F.col("changed_at"), lifecycle.utc_offset, UTC).alias(
            "changed_at"
        ),
        "change_id",
        F.col("status").eqNullSafe(lifecycle.active_status).alias("active"),
    ).dropna()
