"""Reconcile actual billing against the rule sheet and billing schedules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feetrace.columns import (
    MAX_EXPECTED_TRANSACTIONS,
    MIN_EXPECTED_TRANSACTIONS,
    NOT_SET,
    SCHEDULE_KEY,
    SERVICE_KEY,
)
from feetrace.functions.cells import bills_on, parse_bound, parse_count
from feetrace.functions.dates import date_literal
from feetrace.functions.messages import money_sum
from feetrace.operators.attempts import sum_attempt_counts
from feetrace.operators.linking import (
    LINK_KEY,
    count_by_link_key,
    summarize_attempts,
    under_link_keys,
)
from feetrace.operators.report import count_active_per_service
from feetrace.operators.rules import attach_rules, drop_muted, rule_payload_field
from feetrace.operators.skew import join_lookup
from feetrace.plans.audit import Audit
from feetrace.settings import DEFAULTS, Settings
from feetrace.sources.tables import Source


def _count_users_by_attempts(audit: Audit) -> DataFrame:
    """Count `active_users` per unmuted service and attempt count, and attach the service's rule."""
    counts = count_active_per_service(audit.totals, by=["total_transactions"])
    return drop_muted(
        attach_rules(counts, audit.rules, ["total_transactions", *SERVICE_KEY])
    )


def expectation_breaches(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count subscribers below, above and within the rule's attempt thresholds per unmuted service.

    Negative or non-numeric thresholds are treated as unbounded.
    """

    def count_users_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("active_users")).otherwise(0))

    is_below_min = (F.col("total_transactions") < F.col("minimum")).eqNullSafe(True)
    is_above_max = (F.col("total_transactions") > F.col("maximum")).eqNullSafe(True)
    return (
        _count_users_by_attempts(Audit(spark, source, settings))
        .withColumn(
            "minimum", parse_bound(rule_payload_field(MIN_EXPECTED_TRANSACTIONS))
        )
        .withColumn(
            "maximum", parse_bound(rule_payload_field(MAX_EXPECTED_TRANSACTIONS))
        )
        .groupBy(*SERVICE_KEY, rule_payload_field("handled_by"))
        .agg(
            F.sum("active_users").alias("active_users"),
            F.min("minimum").alias("minimum"),
            F.max("maximum").alias("maximum"),
            count_users_if(is_below_min).alias("below_users"),
            count_users_if(is_above_max).alias("above_users"),
            count_users_if(~is_below_min & ~is_above_max).alias("within_users"),
        )
    )


def frequency_disagreements(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the scheduled, rule sheet and observed billing frequencies of each unmuted service.

    The observed frequency is the mode of the attempt counts among billed subscribers, with ties
    going to the smaller value. `disagrees` is true when the known frequencies are not all equal.
    """
    attempt_count = F.col("total_transactions")
    user_count = F.col("active_users")
    mode_struct = F.max(
        F.when(
            attempt_count > 0, F.struct(user_count, (-attempt_count).alias("negated"))
        )
    )
    sheet_frequency = parse_count(rule_payload_field("billing_frequency")).alias(
        "sheet_frequency"
    )
    frequency_cols = [
        F.nullif("frequency", F.lit(NOT_SET)),
        "sheet_frequency",
        "observed_frequency",
    ]
    return (
        _count_users_by_attempts(Audit(spark, source, settings))
        .groupBy(*SERVICE_KEY, sheet_frequency)
        .agg(
            (-mode_struct["negated"]).alias("observed_frequency"),
            F.coalesce(mode_struct["active_users"], F.lit(0)).alias("observed_users"),
        )
        .withColumn(
            "disagrees",
            ~F.least(*frequency_cols).eqNullSafe(F.greatest(*frequency_cols)),
        )
    )


def missed_revenue(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum the fees due in the review week but never attempted, per unmuted service with a price.

    One subscriber's extra attempts do not offset another's missed attempts. Amounts are in the
    country's local currency.
    """
    audit = Audit(spark, source, settings)
    expected_attempts = F.col("frequency")
    tariff = F.col("tariff")
    shortfall = F.greatest(expected_attempts - F.col("total_transactions"), F.lit(0))
    services = count_active_per_service(
        audit.totals.filter((expected_attempts > 0) & (tariff > 0)),
        F.count_if(shortfall > 0).alias("short_users"),
        F.sum(shortfall).alias("missed_attempts"),
        money_sum(expected_attempts * tariff).alias("scheduled_amount"),
        money_sum(shortfall * tariff).alias("missed_amount"),
    ).withColumnRenamed("active_users", "priced_users")
    return drop_muted(attach_rules(services, audit.rules)).select(*services.columns)


def schedule_day_adherence(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count subscribers with an attempt per schedule and weekday, and flag days billing was due."""
    audit = Audit(spark, source, settings)
    weekday_cols = [f"tried_on_{n}" for n in range(7)]
    weekday = F.weekday(F.col("ts").cast("date"))
    subscribers = summarize_attempts(
        audit.scheduled.filter(F.col("frequency") > 0),
        audit.attempts,
        audit.policy,
        *(F.bool_or(weekday == n).alias(name) for n, name in enumerate(weekday_cols)),
    )
    day = F.date_add(date_literal(audit.week.start), "weekday")
    return (
        subscribers.groupBy(*SCHEDULE_KEY, "billing_days")
        .agg(
            F.count("*").alias("subscriptions"),
            F.array(*map(F.count_if, weekday_cols)).alias("days"),
        )
        .select("*", F.posexplode("days").alias("weekday", "attempted"))
        .select(
            *SCHEDULE_KEY,
            day.alias("day"),
            bills_on(F.col("billing_days"), day).alias("due"),
            "subscriptions",
            "attempted",
        )
    )


def tariff_mismatches(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the week's attempts that differ from the scheduled price, per schedule and amount.

    `delivered_difference` is the amount subscribers overpaid, or underpaid if negative.
    """
    audit = Audit(spark, source, settings)
    priced_subscriptions = audit.scheduled.filter(F.col("tariff") > 0)
    subscription_counts = count_by_link_key(
        priced_subscriptions, audit.policy, [*SCHEDULE_KEY, "tariff"]
    )
    charges = (
        under_link_keys(audit.attempts, audit.policy)
        .groupBy(*LINK_KEY, F.col("tariff").alias("charged_tariff"))
        .agg(*sum_attempt_counts())
    )
    subscriptions = F.col("subscriptions")
    tariff_diff = F.col("charged_tariff") - F.col("tariff")
    paid_count = subscriptions * F.col("delivered_transactions")
    return (
        join_lookup(subscription_counts, charges, LINK_KEY, "inner")
        .filter(tariff_diff != 0)
        .groupBy(
            *SCHEDULE_KEY, "charged_tariff", F.col("tariff").alias("scheduled_tariff")
        )
        .agg(
            F.sum(subscriptions * F.col("total_transactions")).alias("attempts"),
            F.sum(subscriptions).alias("subscriptions"),
            money_sum(paid_count * tariff_diff).alias("delivered_difference"),
        )
    )
