"""Select the current billing schedules and join their billing terms to subscribers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feetrace.columns import COUNTRY, NOT_SET, PLATFORM_A_MAIN, SCHEDULE_KEY
from feetrace.functions.cells import billing_frequency
from feetrace.functions.dates import parse_timestamp
from feetrace.functions.identifiers import (
    gateway_from_group,
    normalize_identifiers,
    coalesce_or_unknown,
)

ACTIVE_SCHEDULE = "A"


def project_schedules(sub_schedule: DataFrame) -> DataFrame:
    """Map platform A's current and historical schedules to the audit schema."""
    schedules = sub_schedule.select(
        COUNTRY,
        "scheduleid",
        gateway_from_group(F.col("servicegroup")).alias("gateway"),
        F.col("shortcode").alias("service_identifier1"),
        "serviceid",
        F.col("price").alias("tariff"),
        F.col("frequency").alias("billing_days"),
        F.col("status").alias("schedule_status"),
        coalesce_or_unknown("telco").alias("operator_code"),
        parse_timestamp(F.col("updatedate")).alias("updatedate"),
        F.lit(PLATFORM_A_MAIN).alias("platform"),
    )
    return normalize_identifiers(
        schedules, ["scheduleid", "service_identifier1", "serviceid"]
    )


def explode_operators(schedules: DataFrame) -> DataFrame:
    """Explode the comma-separated operator list into one row per entry, without normalizing it."""
    return schedules.withColumn(
        "operator_code", F.explode(F.split("operator_code", ","))
    )


def select_current_schedules(exploded_schedules: DataFrame) -> DataFrame:
    """Select the current schedule for each service and operator.

    Prefer active schedules, then the latest `updatedate` (null counts as the most recent), then
    the highest id.
    """
    window = Window.partitionBy(*SCHEDULE_KEY).orderBy(
        F.col("schedule_status").eqNullSafe(ACTIVE_SCHEDULE).desc(),
        F.desc_nulls_first("updatedate"),
        F.col("scheduleid").cast("long").desc(),
    )
    return (
        exploded_schedules.filter(F.col("serviceid").isNotNull())
        .withColumn("place", F.row_number().over(window))
        .filter(F.col("place") == 1)
        .select(
            *SCHEDULE_KEY,
            "scheduleid",
            "tariff",
            "billing_days",
            "schedule_status",
            "updatedate",
        )
    )


def attach_schedule(subscribers: DataFrame, current_schedules: DataFrame) -> DataFrame:
    """Add `tariff`, `billing_days` and `frequency`, defaulting to -1, '' and -1 if unmatched."""
    billing_terms = current_schedules.select(
        *SCHEDULE_KEY,
        "tariff",
        "billing_days",
        billing_frequency(F.col("billing_days")).alias("frequency"),
    )
    return subscribers.join(billing_terms, list(SCHEDULE_KEY), "left").select(
        *subscribers.columns,
        F.coalesce("tariff", F.lit(NOT_SET)).alias("tariff"),
        F.coalesce("billing_days", F.lit("")).alias("billing_days"),
        F.coalesce("frequency", F.lit(NOT_SET)).alias("frequency"),
    )
