"""Intermediate audit results, for verifying report figures stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feetrace.columns import ATTEMPT_COUNTS, RULE_KEY, SERVICE_KEY, SUBSCRIPTION_KEY
from feetrace.operators import report
from feetrace.operators.linking import link_attempts
from feetrace.operators.reconciliation import link_and_reconcile
from feetrace.operators.rules import match_rules
from feetrace.operators.subscribers import clean_keywords
from feetrace.plans.audit import Audit
from feetrace.settings import DEFAULTS, Settings
from feetrace.sources.tables import Source


def active_subscribers(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return both platforms' subscriptions that were active all week in a country under review."""
    return Audit(spark, source, settings).subscribers


def current_schedules(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the current billing schedule for each service and operator."""
    return Audit(spark, source, settings).schedules


def scheduled_subscribers(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return active subscriptions with their price, billing days, frequency and cleaned keyword."""
    return Audit(spark, source, settings).scheduled


def active_per_service(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the subscriptions that were active all week, per service."""
    return report.count_active_per_service(Audit(spark, source, settings).scheduled)


def rule_candidates(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all matching rules for each service, with the score used to rank them."""
    audit = Audit(spark, source, settings)
    candidates = match_rules(
        report.count_active_per_service(audit.scheduled), audit.rules
    )
    return candidates.select(*SERVICE_KEY, "rule_order", "score")


def service_catalog(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each service that had subscribers, with its best-matching rule's expected values.

    Muted services are included.
    """
    catalog = Audit(spark, source, settings).catalog
    return catalog.select(
        *SERVICE_KEY, "active_users", "rule_order", "payload.*", "muted"
    )


def linked_attempts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join subscriptions to their attempt groups, producing the rows that the report counts."""
    audit = Audit(spark, source, settings)
    return link_attempts(audit.scheduled, audit.attempt_groups, audit.policy)


def attempt_histogram(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the report's non-empty buckets before rules are applied, including muted services."""
    return report.drop_rows_without_service(
        Audit(spark, source, settings).histogram
    ).drop("subscriptions")


def attempts_per_subscriber(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per active subscription with the week's attempt counts; 0 means unbilled."""
    return Audit(spark, source, settings).totals.select(
        *SUBSCRIPTION_KEY,
        "msisdn",
        "tracking_id",
        "createdate",
        "serviceid",
        *RULE_KEY,
        "frequency",
        "tariff",
        *ATTEMPT_COUNTS,
    )


def weekly_subscriber_attempts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return attempt counts per subscription and active week in the history window."""
    totals = Audit(spark, source, settings).weekly_totals
    return totals.select(
        "week_start", *SUBSCRIPTION_KEY, *RULE_KEY, "frequency", *ATTEMPT_COUNTS
    )


def subscription_spans(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return both platforms' active and ended subscriptions, with start and end times in UTC."""
    return Audit(spark, source, settings).spans.select(
        *SUBSCRIPTION_KEY, "msisdn", "tracking_id", *RULE_KEY, "createdate", "ended_at"
    )


def platform_reconciliation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count subscriptions, warehouse attempts and matched attempts per country and platform."""
    audit = Audit(spark, source, settings)
    subscribers = clean_keywords(audit.subscribers, audit.policy)
    return link_and_reconcile(subscribers, audit.attempts, audit.policy)
