"""Aggregate the warehouse's billing messages into attempt counts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feetrace.columns import ATTEMPT_COUNTS, ATTEMPT_KEY, COUNTRY
from feetrace.functions.dates import week_start, in_period
from feetrace.functions.identifiers import coalesce_or_unknown
from feetrace.functions.messages import is_attempt, is_delivered, payer
from feetrace.periods import Period


def filter_billable_attempts(
    transactions: DataFrame, period: Period | None = None, having: Sequence[str] = ()
) -> DataFrame:
    """Return the messages that are billing attempts, whether or not they were delivered.

    `period` filters by send time, and `having` lists columns that must not be null.
    """
    conditions = [is_attempt(), *(F.col(name).isNotNull() for name in having)]
    if period is not None:
        conditions.append(in_period(F.col("ts"), period))
    return transactions.filter(reduce(and_, conditions))


def get_attempts_with_payer(transactions: DataFrame) -> DataFrame:
    """Return attempts across all dates with a non-null timestamp, country and `payer`."""
    with_payer = transactions.withColumn("payer", payer())
    return filter_billable_attempts(with_payer, having=["ts", COUNTRY, "payer"])


def fill_missing_identifiers(messages: DataFrame) -> DataFrame:
    """Fill missing tracking ids and keywords with 'Unknown'."""
    return messages.withColumns(
        {
            name: coalesce_or_unknown(name)
            for name in ("tracking_id", "service_identifier2")
        }
    )


def add_unit_counts(attempts: DataFrame) -> DataFrame:
    """Add total and delivered counts, treating each message as a single-attempt group."""
    return attempts.withColumns(
        {
            "total_transactions": F.lit(1),
            "delivered_transactions": is_delivered().cast("int"),
        }
    )


def sum_attempt_counts() -> list[Column]:
    """Return aggregate expressions that sum the attempt count columns."""
    return [F.sum(name).alias(name) for name in ATTEMPT_COUNTS]


def attempts_per_user(
    attempts: DataFrame, by: Sequence[Column | str] = ()
) -> DataFrame:
    """Count attempts per attempt group (user identity, route, service and country)."""
    messages = fill_missing_identifiers(attempts.filter(F.col(COUNTRY).isNotNull()))
    return (
        add_unit_counts(messages).groupBy(*by, *ATTEMPT_KEY).agg(*sum_attempt_counts())
    )


def count_weekly_attempts_per_user(
    transactions: DataFrame, period: Period | None = None
) -> DataFrame:
    """Count attempts per attempt group and `week_start`."""
    attempts = filter_billable_attempts(transactions, period, having=["ts"])
    return attempts_per_user(attempts, by=[week_start(F.col("ts")).alias("week_start")])


def attempt_sort_order() -> list[Column]:
    """Return the sort order used to save and export attempt groups."""
    return [F.asc_nulls_last(name) for name in ATTEMPT_KEY]
