"""Configuration checks that find gaps in the rule sheet and billing schedules."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feetrace.columns import COUNTRY, PLATFORM_B, SCHEDULE_KEY, SERVICE_KEY, WILDCARD
from feetrace.functions.cells import is_blank
from feetrace.operators.report import count_active_per_service
from feetrace.operators.rules import (
    PATTERN,
    attach_rules,
    match_rules,
    get_review_countries,
    rule_rank,
)
from feetrace.operators.schedules import ACTIVE_SCHEDULE
from feetrace.plans.audit import Audit
from feetrace.settings import DEFAULTS, Settings
from feetrace.sources.tables import Source


def review_blind_spots(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count all active subscriptions by report status: covered, no rule, or exclusion reason."""
    audit = Audit(spark, source, settings)
    services = (
        audit.with_service(audit.subscribers_everywhere).groupBy(*SERVICE_KEY).count()
    )
    reviewed_countries = get_review_countries(audit.rules).withColumn(
        "reviewed", F.lit(True)
    )
    reason = (
        F.when(F.col("reviewed").isNull(), "country_not_reviewed")
        .when(
            F.col("gateway").isNull() | F.col("operator_code").isNull(),
            "no_gateway_or_operator",
        )
        .when(F.col("muted"), "muted")
        .when(F.col("rule_order").isNull(), "no_rule")
        .otherwise("covered")
    )
    return (
        attach_rules(services, audit.rules)
        .join(reviewed_countries, COUNTRY, "left")
        .groupBy(COUNTRY, "platform", reason.alias("reason"))
        .agg(F.sum("count").alias("subscriptions"))
    )


def rule_usage_audit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report how many services and users each rule applies to, or why it has no effect."""
    audit = Audit(spark, source, settings)
    usage = (
        match_rules(count_active_per_service(audit.scheduled), audit.rules)
        .withColumn("won", rule_rank() == 1)
        .groupBy("rule_order")
        .agg(
            F.count("*").alias("services_fitted"),
            F.count_if("won").alias("services_won"),
            F.sum(F.when(F.col("won"), F.col("active_users"))).alias("users_governed"),
        )
    )
    metric_cols = ["services_fitted", "services_won", "users_governed"]
    usage_status = (
        F.when(F.col(COUNTRY) == WILDCARD, "no_country")
        .when(F.col("services_won") > 0, "used")
        .when(F.col("services_fitted") > 0, "shadowed")
        .when(
            reduce(
                and_, (F.col(col_name) == WILDCARD for col_name in PATTERN.values())
            ),
            "all_wildcards",
        )
        .otherwise("unmatched")
    )
    return (
        audit.rules.join(usage, "rule_order", "left")
        .fillna(0, metric_cols)
        .select("rule_order", COUNTRY, *metric_cols, usage_status.alias("verdict"))
    )


def schedule_gaps(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report platform A services and operators whose subscribers have no usable schedule, and why.

    'spaces_in_list' marks a schedule that would match if its operator codes were trimmed.
    """
    audit = Audit(spark, source, settings)
    join_keys = list(SCHEDULE_KEY)
    subscription_counts = (
        audit.subscribers.filter(F.col("platform") != PLATFORM_B)
        .groupBy(join_keys)
        .agg(F.count("*").alias("subscriptions"))
    )
    trimmed_schedule_keys = (
        audit.schedules.withColumn("operator_code", F.trim("operator_code"))
        .select(*join_keys, F.lit(True).alias("listed"))
        .distinct()
    )
    is_unscheduled = F.col("scheduleid").isNull()
    gap_reason = (
        F.when(is_unscheduled & F.col("listed"), "spaces_in_list")
        .when(is_unscheduled, "no_schedule")
        .when(~F.col("schedule_status").eqNullSafe(ACTIVE_SCHEDULE), "inactive")
        .when(is_blank(F.col("billing_days")), "no_days")
        .when(F.coalesce("tariff", F.lit(0)) <= 0, "no_price")
    )
    return (
        subscription_counts.join(audit.schedules, join_keys, "left")
        .join(trimmed_schedule_keys, join_keys, "left")
        .select(*join_keys, gap_reason.alias("gap"), "scheduleid", "subscriptions")
        .filter(F.col("gap").isNotNull())
    )
