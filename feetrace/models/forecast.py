"""Forecast daily attempts per gateway as a baseline for detecting missing volume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feetrace.columns import COUNTRY
from feetrace.functions.arrays import array_median, collect_map
from feetrace.functions.dates import period_dates
from feetrace.operators.attempts import filter_billable_attempts
from feetrace.settings import DEFAULTS, Settings
from feetrace.sources.tables import Source, open_tables

_GROWTH_DAMPING = (
    10  # additive smoothing, in attempts, so low-volume days do not imply a trend
)
_MAX_GROWTH_FACTOR = 1.15  # per week, up or down


def volume_forecast(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return actual and forecast attempts per gateway and day of the audit week.

    Billing has weekly seasonality, so the forecast is the median of the same weekday in prior
    weeks, each projected forward by the gateway's median weekly growth. Medians prevent past
    outages from lowering the baseline. Weeks before a gateway's first activity are excluded.
    """
    gateway_key = [COUNTRY, "gateway"]
    num_prior_weeks = settings.history_weeks - 1
    transactions = open_tables(spark, source).during(
        "billing_transactions", settings.history
    )
    series = (
        filter_billable_attempts(transactions, settings.history, having=gateway_key)
        .groupBy(*gateway_key, F.col("ts").cast("date").alias("day"))
        .count()
        .groupBy(gateway_key)
        .agg(
            collect_map("day", "count").alias("sent"),
            F.min("day").alias("first_day"),
        )
    )

    def get_attempts(day: Column) -> Column:
        return F.coalesce(F.try_element_at("sent", day), F.lit(0))

    def compute_weekly_growth(day: Column) -> Column:
        return (get_attempts(day) + _GROWTH_DAMPING) / (
            get_attempts(F.date_sub(day, 7)) + _GROWTH_DAMPING
        )

    def project_attempts(lag_weeks: Column) -> Column:
        return get_attempts(F.date_sub("day", 7 * lag_weeks)) * F.pow(
            "growth", lag_weeks
        )

    prior_dates = F.slice(period_dates(settings.history), 1, 7 * num_prior_weeks)
    comparable_dates = F.filter(
        prior_dates, lambda day: F.date_sub(day, 7) >= F.col("first_day")
    )
    median_growth = F.coalesce(
        array_median(F.transform(comparable_dates, compute_weekly_growth)), F.lit(1.0)
    )
    clipped_growth = F.least(
        F.greatest(median_growth, F.lit(1 / _MAX_GROWTH_FACTOR)),
        F.lit(_MAX_GROWTH_FACTOR),
    )
    age_weeks = F.ceil(
        F.datediff(period_dates(settings.week)[0], "first_day") / 7
    ).cast("int")
    return (
        series.filter(age_weeks > 0)
        .withColumn("growth", clipped_growth)
        .withColumn("day", F.explode(period_dates(settings.week)))
        .select(
            *gateway_key,
            "day",
            get_attempts(F.col("day")).alias("attempts"),
            array_median(
                F.transform(F.sequence(F.lit(1), age_weeks), project_attempts)
            ).alias("forecast"),
        )
    )
