"""Triage of billing gaps by likely root cause and recoverable revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feetrace.analysis.expectations import missed_revenue
from feetrace.analysis.linkage import with_owner_counts
from feetrace.columns import CONNECTION_KEY, COUNTRY, PLATFORM_B, SERVICE_KEY, UNKNOWN
from feetrace.functions.cells import is_blank
from feetrace.functions.identifiers import clean_phone
from feetrace.operators.attempts import sum_attempt_counts
from feetrace.operators.linking import (
    is_placeholder,
    placeholder_salt,
    sum_attempts_per_subscription,
)
from feetrace.operators.report import count_active_per_service
from feetrace.operators.rules import attach_rules, drop_muted, rule_payload_field
from feetrace.operators.skew import join_lookup
from feetrace.plans.audit import Audit
from feetrace.settings import DEFAULTS, Settings
from feetrace.sources.tables import Source
from feetrace.storage.scratch import pin_as_table

# Smoothing weight: at this many attempts, the connection and country rates are weighted equally.
_MIN_RELIABLE_ATTEMPTS = 20


def unbilled_root_causes(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each unmuted service's unbilled subscribers by the first matching root cause.

    - 'no_phone': the subscription has no chargeable phone number, or only the masked one.
    - 'phone_was_tried': its phone number has unmatched attempts, so linking may have failed.
    - 'no_schedule': it is on platform A, which bills by schedule, and has no billing days.
    - 'silent_connection': there were no attempts for its gateway and operator.
    - 'silent_service': the connection has traffic, but no subscriber of the service was billed.
    - 'skipped': other subscribers of the service were billed, but this one was not.
    """
    audit = Audit(spark, source, settings).pinned()
    phone = F.when(~is_placeholder("msisdn"), clean_phone(F.col("msisdn"))).alias(
        "phone"
    )
    has_id_match = (F.col("by_tracking_id") > 0) & (F.col("tracking_id") != UNKNOWN)
    unmatched = with_owner_counts(audit).filter(
        (F.col("by_phone") == 0) & ~has_id_match
    )
    attempted_phones = unmatched.select(
        COUNTRY, phone, F.lit(True).alias("tried")
    ).distinct()
    active_connections = audit.attempt_groups.select(
        *CONNECTION_KEY, F.lit(True).alias("works")
    ).distinct()

    cause_checks = {
        "no_phone": F.col("phone").isNull(),
        "phone_was_tried": F.col("tried").isNotNull(),
        "no_schedule": (F.col("platform") != PLATFORM_B)
        & is_blank(F.col("billing_days")),
        "shared": F.lit(True),
    }
    first_cause = F.coalesce(
        *(F.when(condition, name) for name, condition in cause_checks.items())
    )
    is_unbilled = F.col("total_transactions") == 0
    totals = sum_attempts_per_subscription(
        audit.scheduled, audit.attempt_groups, audit.policy
    )
    services = count_active_per_service(
        join_lookup(
            totals.select("*", phone),
            attempted_phones,
            [COUNTRY, "phone"],
            salt=placeholder_salt("phone"),
        ),
        F.bool_and(is_unbilled).alias("silent"),
        *(
            F.count_if(is_unbilled & (first_cause == name)).alias(name)
            for name in cause_checks
        ),
    )
    fallback_cause = (
        F.when(F.col("works").isNull(), "silent_connection")
        .when(F.col("silent"), "silent_service")
        .otherwise("skipped")
    )
    causes = F.array_append(F.lit(list(cause_checks)[:-1]), fallback_cause)
    counts = F.explode(F.map_from_arrays(causes, F.array(*cause_checks)))
    return (
        join_lookup(
            drop_muted(attach_rules(services, audit.rules)),
            active_connections,
            CONNECTION_KEY,
        )
        .select(
            *SERVICE_KEY,
            rule_payload_field("handled_by"),
            counts.alias("cause", "unbilled_users"),
        )
        .filter(F.col("unbilled_users") > 0)
    )


def recoverable_revenue(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate how much of each service's missed revenue would have been collected if attempted.

    Many attempts fail, so `missed_amount` overstates the loss. It is scaled by the connection's
    delivery rate for the week, smoothed toward the country rate when there are few attempts.
    Attempts without a real phone number, such as test line traffic, are not representative and are
    excluded. For a country with no attempts, `delivery_rate` and `recoverable_amount` are null.
    """
    audit = Audit(spark, source, settings)
    attempts = F.col("total_transactions")
    delivered = F.col("delivered_transactions")
    valid_attempts = audit.attempts.filter(~is_placeholder("msisdn"))
    connection_totals = pin_as_table(
        valid_attempts.groupBy(*CONNECTION_KEY).agg(*sum_attempt_counts())
    )
    country_rates = connection_totals.groupBy(COUNTRY).agg(
        (F.sum(delivered) / F.sum(attempts)).alias("country_rate")
    )
    smoothed_rate = (
        F.zeroifnull(delivered) + _MIN_RELIABLE_ATTEMPTS * F.col("country_rate")
    ) / (F.zeroifnull(attempts) + _MIN_RELIABLE_ATTEMPTS)
    recoverable_amount = F.col("missed_amount") * smoothed_rate.cast("decimal(10,9)")
    return (
        missed_revenue(spark, audit.tables, settings)
        .filter(F.col("missed_attempts") > 0)
        .join(connection_totals, list(CONNECTION_KEY), "left")
        .join(country_rates, COUNTRY, "left")
        .select(
            *SERVICE_KEY,
            "missed_attempts",
            "missed_amount",
            smoothed_rate.alias("delivery_rate"),
            recoverable_amount.cast("decimal(22,2)").alias("recoverable_amount"),
        )
    )
