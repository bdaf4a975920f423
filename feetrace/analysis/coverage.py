"""Billing coverage metrics and breakdowns of unbilled subscribers.

Unlike the weekly report, these queries count each subscription once, with all of its attempts.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feetrace.columns import CONNECTION_KEY, COUNTRY, SERVICE_FIELDS, SERVICE_KEY
from feetrace.operators.report import (
    count_active_per_service,
    fixed_bucket_counts,
    drop_rows_without_service,
)
from feetrace.operators.rules import rule_payload_field
from feetrace.plans.audit import Audit
from feetrace.settings import DEFAULTS, Settings
from feetrace.sources.tables import Source
from feetrace.storage.scratch import materialize

DIMENSIONS = (
    "platform",
    "gateway",
    "operator_code",
    "service_identifier2",
    "signup_month",
)


def _unbilled_users() -> Column:
    return F.count_if(F.col("total_transactions") == 0).alias("unbilled_users")


def _unbilled_share() -> Column:
    return (F.col("unbilled_users") / F.col("active_users")).alias("unbilled_share")


def _sums(*columns: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]


def billing_coverage(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count subscribers with no attempts, any attempt, and a paid attempt per unmuted service."""
    services = Audit(spark, source, settings).per_unmuted_service(
        _unbilled_users(),
        F.count_if(F.col("total_transactions") > 0).alias("billed_users"),
        F.count_if(F.col("delivered_transactions") > 0).alias("paying_users"),
    )
    count_cols = ["active_users", "unbilled_users", "billed_users", "paying_users"]
    return services.select(*SERVICE_KEY, *count_cols, _unbilled_share())


def report_per_subscriber(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    highest_bucket: int = 7,
) -> DataFrame:
    """Build the report with a fixed schema for dashboards: `trx_0`, `trx_1`, ... and `trx_over`."""
    buckets = fixed_bucket_counts(highest_bucket)
    services = Audit(spark, source, settings).per_unmuted_service(*buckets.values())
    return services.select(
        *SERVICE_KEY, "active_users", rule_payload_field("handled_by"), *buckets
    )


def top_unbilled_services(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS, places: int = 10
) -> DataFrame:
    """Return the top `places` services in each country, ranked by unbilled subscriber count.

    `cumulative_share` is the fraction of the country's unbilled subscribers that belong to a
    service and those ranked above it.
    """
    affected_services = materialize(
        billing_coverage(spark, source, settings).filter(F.col("unbilled_users") > 0)
    )
    country_totals = affected_services.groupBy(COUNTRY).agg(
        F.sum("unbilled_users").alias("in_country")
    )
    rank_window = Window.partitionBy(COUNTRY).orderBy(
        F.desc("unbilled_users"), *SERVICE_FIELDS
    )
    cumulative_share = F.sum("unbilled_users").over(rank_window) / F.col("in_country")
    return (
        affected_services.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .join(country_totals, COUNTRY)
        .select(
            COUNTRY,
            "place",
            *SERVICE_FIELDS,
            "active_users",
            "unbilled_users",
            cumulative_share.alias("cumulative_share"),
        )
    )


def coverage_rollup(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up coverage by operator, gateway, country and overall to help isolate billing faults."""
    level_index = sum(F.grouping(name).cast("int") for name in CONNECTION_KEY)
    level = F.lit(["operator", "gateway", "country", "all"])[level_index]
    count_cols = ["active_users", "unbilled_users", "paying_users"]
    return (
        billing_coverage(spark, source, settings)
        .rollup(*CONNECTION_KEY)
        .agg(
            level.alias("level"),
            F.count("*").alias("services"),
            F.count_if(F.col("billed_users") == 0).alias("silent_services"),
            *_sums(*count_cols),
        )
        .select(
            "level",
            *CONNECTION_KEY,
            "services",
            "silent_services",
            *count_cols,
            _unbilled_share(),
        )
    )


def coverage_week_over_week(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each service's weekly unbilled share, with newly unbilled and recovered counts.

    A new fault shows as a spike in `newly_unbilled`; an ongoing one as a high but steady share.
    """
    current_attempts = F.col("total_transactions")
    previous_attempts = F.try_element_at("earlier_totals", F.lit(-1))
    weekly_counts = count_active_per_service(
        Audit(spark, source, settings).weekly_totals,
        _unbilled_users(),
        F.count_if((current_attempts == 0) & (previous_attempts > 0)).alias(
            "newly_unbilled"
        ),
        F.count_if((current_attempts > 0) & (previous_attempts == 0)).alias(
            "recovered"
        ),
        by=["week_start"],
    )
    date_window = Window.partitionBy(*SERVICE_KEY).orderBy(F.unix_date("week_start"))
    return weekly_counts.withColumn("unbilled_share", _unbilled_share()).select(
        "week_start",
        *SERVICE_KEY,
        "active_users",
        "unbilled_users",
        "unbilled_share",
        F.max("unbilled_share")
        .over(date_window.rangeBetween(-7, -7))
        .alias("previous_share"),
        "newly_unbilled",
        "recovered",
    )


def unbilled_segments(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    least_unbilled: int = 3,
    least_lift: int = 2,
) -> DataFrame:
    """Find segments with an unusually high unbilled share across all combinations of `DIMENSIONS`.

    `lift` is the ratio of a segment's unbilled share to its country's. Dimensions outside a
    segment's grouping set are null. Subscribers are pre-aggregated at the finest grain, so the
    grouping sets expand the aggregated rows rather than the subscriber rows.
    """
    subscribers = drop_rows_without_service(
        Audit(spark, source, settings).totals
    ).withColumn("signup_month", F.trunc(F.col("createdate").cast("date"), "month"))
    base_counts = materialize(
        subscribers.groupBy(COUNTRY, *DIMENSIONS).agg(
            F.count("*").alias("active_users"), _unbilled_users()
        )
    )
    # Cast to decimal so the comparison of the two shares stays exact for large counts.
    country_totals = base_counts.groupBy(COUNTRY).agg(
        F.sum("active_users").cast("decimal(19,0)").alias("country_active"),
        F.sum("unbilled_users").cast("decimal(19,0)").alias("country_unbilled"),
    )
    grouping_sets = [
        [COUNTRY, *dims]
        for n in range(len(DIMENSIONS))
        for dims in combinations(DIMENSIONS, n + 1)
    ]
    observed = F.col("unbilled_users") * F.col("country_active")
    expected = F.col("active_users") * F.col("country_unbilled")
    lift = observed.cast("double") / expected.cast("double")
    return (
        base_counts.groupingSets(grouping_sets, COUNTRY, *DIMENSIONS)
        .agg(*_sums("active_users", "unbilled_users"))
        .filter(F.col("unbilled_users") >= max(least_unbilled, 1))
        .join(country_totals, COUNTRY)
        .filter(observed >= least_lift * expected)
        .select(
            COUNTRY, *DIMENSIONS, "active_users", "unbilled_users", lift.alias("lift")
        )
    )
