"""Retention and revenue analysis by weekly sign-up cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feetrace.columns import COUNTRY
from feetrace.functions.dates import period_start_dates, midnight, week_start
from feetrace.functions.messages import is_delivered, money_sum
from feetrace.operators.attempts import filter_billable_attempts
from feetrace.operators.linking import (
    LINK_KEY,
    UNKNOWN_ID_KEY,
    under_link_keys,
    with_link_key,
)
from feetrace.operators.ordered import with_running_aggregates
from feetrace.plans.audit import Audit
from feetrace.settings import DEFAULTS, Settings
from feetrace.sources.tables import Source

_COHORT_KEY = [COUNTRY, "platform", "cohort_week"]


def cohort_retention_revenue(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute retention, paying subscribers and revenue per sign-up cohort and history week.

    Unlike in the weekly review, each fee is attributed only once, so `collected` sums to actual
    revenue. Refunds are not deducted.
    """
    audit = Audit(spark, source, settings)
    cohort_week = week_start(F.col("createdate")).alias("cohort_week")
    report_week = F.col("week_start")
    retained_count = F.when(F.col("last_week") <= report_week, 0).otherwise(
        F.col("count")
    )
    retention = (
        audit.spans.groupBy(
            COUNTRY,
            "platform",
            cohort_week,
            week_start(F.col("ended_at")).alias("last_week"),
        )
        .count()
        .withColumn("week_start", F.explode(period_start_dates(settings.weeks)))
        .filter(report_week >= F.col("cohort_week"))
        .groupBy(*_COHORT_KEY, "week_start")
        .agg(
            F.sum("count").alias("subscriptions"),
            F.sum(retained_count).alias("retained"),
        )
    )
    revenue = (
        _attribute_fees_to_subscriptions(audit)
        .groupBy(
            COUNTRY,
            "platform",
            cohort_week,
            week_start(F.col("ts")).alias("week_start"),
        )
        .agg(
            F.count_distinct("accountid").alias("paying"),
            money_sum(F.col("tariff")).alias("collected"),
        )
    )
    return retention.join(revenue, [*_COHORT_KEY, "week_start"], "left").fillna(
        0, ["paying", "collected"]
    )


def _attribute_fees_to_subscriptions(audit: Audit) -> DataFrame:
    """Attribute each paid message once, to the latest matching subscription as of its timestamp.

    A running maximum per link key avoids a many-to-many join of fees and subscriptions.
    """
    ts, link_key = F.col("ts"), F.col("link_key")
    paid_attempts = filter_billable_attempts(audit.transactions).filter(
        is_delivered() & (ts < midnight(audit.week.end))
    )
    fees = under_link_keys(paid_attempts, audit.policy).select(
        *LINK_KEY, "ts", "trx_id", "tariff"
    )
    sign_ups = (
        with_link_key(audit.spans, audit.policy)
        .groupBy(*LINK_KEY, F.col("createdate").alias("ts"))
        .agg(F.min(F.struct("createdate", "platform", "accountid")).alias("owner"))
    )
    events = fees.unionByName(sign_ups, allowMissingColumns=True).filter(
        link_key != UNKNOWN_ID_KEY
    )
    # Sign-ups have a null `trx_id`, so they sort before fees with the same timestamp.
    attributed_fees = with_running_aggregates(
        events, LINK_KEY, ["ts", "trx_id"], {"owner": F.max}
    ).dropna(subset=["trx_id", "owner"])
    precedence = F.struct(
        "ts",
        (-F.col("tariff")).alias("cheapness"),
        (ts - F.col("owner.createdate")).alias("age"),
        COUNTRY,
        *(f"owner.{name}" for name in ("platform", "accountid", "createdate")),
        "tariff",
    )
    return (
        attributed_fees.groupBy("trx_id")
        .agg(F.min(precedence).alias("kept"))
        .select("kept.*")
    )
