"""Control totals for reconciling the platforms against the warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feetrace.columns import COUNTRY
from feetrace.operators.linking import (
    LINK_KEY,
    count_by_link_key,
    phone_key,
    tracking_id_key,
)
from feetrace.settings import Policy

_PLATFORM_KEY = [COUNTRY, "platform"]
_METRIC_COLUMNS = ["active_users", "warehouse_transactions", "matched_transactions"]


def sum_active_subscriptions() -> Column:
    """Sum a platform's active subscriptions, including those without a service or phone."""
    return F.sum("subscriptions").alias("active_users")


def count_attempts_by_platform(attempts: DataFrame) -> DataFrame:
    """Count warehouse attempts by country and the platform recorded on the messages."""
    by_platform = attempts.filter(F.col("platform").isNotNull()).groupBy(_PLATFORM_KEY)
    return by_platform.agg(F.sum("total_transactions").alias("warehouse_transactions"))


def sum_matched_attempts() -> Column:
    """Sum the attempts matched to a platform's subscriptions."""
    return F.sum("total_transactions").alias("matched_transactions")


def reconcile_platforms(linked: DataFrame, attempts: DataFrame) -> DataFrame:
    """Compute the three control totals per platform, for countries that have subscribers.

    Each row of `linked` holds a count of `subscriptions` and their `total_transactions`. Matched
    attempts can exceed the warehouse total, since one attempt may match several subscriptions.
    """
    matched = linked.groupBy(_PLATFORM_KEY).agg(
        sum_active_subscriptions(), sum_matched_attempts()
    )
    return _filter_countries_with_subscribers(
        matched.join(count_attempts_by_platform(attempts), _PLATFORM_KEY, "full")
    )


def link_and_reconcile(
    subscribers: DataFrame, attempts: DataFrame, policy: Policy
) -> DataFrame:
    """Compute the `reconcile_platforms` totals from unlinked sources, in one pass over each.

    Each attempt is aggregated by its platform as well as by its two link keys. The platform totals
    have a null link key, so they pass through the full join without matching a subscription.
    """
    link_keys = F.array(tracking_id_key(), phone_key(policy), F.lit(None))
    attempt_totals = (
        attempts.select("*", F.posexplode(link_keys).alias("filing", "link_key"))
        .groupBy(
            *LINK_KEY, F.when(F.col("filing") == 2, F.col("platform")).alias("named")
        )
        .agg(F.sum("total_transactions").alias("filed"))
    )
    platform_attempts = F.when(F.col("named").isNotNull(), F.col("filed"))
    warehouse_total = F.sum(platform_attempts).alias("warehouse_transactions")
    return _filter_countries_with_subscribers(
        count_by_link_key(subscribers, policy, ["platform"])
        .join(attempt_totals, list(LINK_KEY), "full")
        .withColumn("total_transactions", F.col("subscriptions") * F.col("filed"))
        .groupBy(COUNTRY, F.coalesce("platform", "named").alias("platform"))
        .agg(sum_active_subscriptions(), warehouse_total, sum_matched_attempts())
        .filter(F.col("platform").isNotNull())
    )


def _filter_countries_with_subscribers(totals: DataFrame) -> DataFrame:
    has_subscribers = F.count("active_users").over(Window.partitionBy(COUNTRY)) > 0
    filtered = totals.withColumn("subscribed", has_subscribers).filter("subscribed")
    return filtered.select(*_PLATFORM_KEY, *_METRIC_COLUMNS).fillna(0, _METRIC_COLUMNS)
