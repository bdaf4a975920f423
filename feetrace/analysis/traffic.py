"""Health metrics for billing traffic, computed from warehouse data only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feetrace.columns import CONNECTION_KEY
from feetrace.functions.arrays import array_median
from feetrace.functions.dates import (
    date_literal,
    period_label,
    review_week_bounds,
    week_start,
)
from feetrace.functions.messages import is_attempt, is_delivered, money_sum
from feetrace.operators.attempts import filter_billable_attempts
from feetrace.periods import Period
from feetrace.settings import DEFAULTS, Settings
from feetrace.sources.tables import Source, open_tables

_BASELINE_WEEKS = 4


def delivery_by_connection(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate attempts, phones, delivery rate, revenue and refunds by week and connection."""
    tariff = F.col("tariff")
    is_paid = is_attempt() & is_delivered()
    return (
        open_tables(spark, source)["billing_transactions"]
        .filter(F.col("ts").isNotNull() & (tariff != 0))
        .groupBy(week_start(F.col("ts")).alias("week_start"), *CONNECTION_KEY)
        .agg(
            F.count_if(is_attempt()).alias("attempts"),
            F.count_distinct(F.when(is_attempt(), F.col("msisdn"))).alias("phones"),
            F.count_if(is_paid).alias("delivered"),
            money_sum(F.when(is_paid, tariff)).alias("collected"),
            money_sum(F.when((tariff < 0) & is_delivered(), -tariff)).alias("refunded"),
        )
        .withColumn("delivery_rate", F.try_divide("delivered", "attempts"))
    )


def volume_drops(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    weeks_checked: int = 2,
    least_baseline: float = 5,
) -> DataFrame:
    """Find recent days on which a connection's attempt count fell below half of its baseline.

    `baseline` is the median for the same weekday over the previous four weeks. Each daily count is
    exploded to the later days whose baseline includes it, so days without attempts also get a row.
    """
    check_period = Period(
        settings.week.weeks_earlier(weeks_checked - 1).start, settings.week.end
    )
    scan_period = Period(
        check_period.weeks_earlier(_BASELINE_WEEKS).start, check_period.end
    )
    transactions = open_tables(spark, source).during(
        "billing_transactions", scan_period
    )
    daily_counts = (
        filter_billable_attempts(transactions, scan_period, having=CONNECTION_KEY)
        .groupBy(*CONNECTION_KEY, F.col("ts").cast("date").alias("sent_on"))
        .count()
    )

    def count_at_lag(weeks_back: int) -> Column:
        return F.sum(
            F.when(F.col("weeks_back") == weeks_back, F.col("count")).otherwise(0)
        )

    median = array_median(
        F.array(*(count_at_lag(n + 1) for n in range(_BASELINE_WEEKS)))
    )
    day, baseline = F.col("day"), F.col("baseline")
    return (
        daily_counts.withColumn(
            "weeks_back", F.explode(F.sequence(F.lit(0), F.lit(_BASELINE_WEEKS)))
        )
        .withColumn("day", F.date_add("sent_on", 7 * F.col("weeks_back")))
        .filter(
            (day >= date_literal(check_period.start))
            & (day < date_literal(check_period.end))
        )
        .groupBy(*CONNECTION_KEY, day)
        .agg(count_at_lag(0).alias("attempts"), median.alias("baseline"))
        .filter((baseline >= least_baseline) & (F.col("attempts") < baseline / 2))
    )


def review_calendar(spark: SparkSession, source: Source) -> DataFrame:
    """Return the review week for each load date and its data completeness as of that date.

    This shows how long after Monday the review should wait for late-arriving rows.
    """
    load_counts = (
        open_tables(spark, source)["billing_transactions"]
        .groupBy(
            F.col("loaded_at").cast("date").alias("loaded_on"),
            F.when(is_attempt(), week_start(F.col("ts"))).alias("week_sent"),
        )
        .count()
    )

    # Loaded rows count toward their week from the next day. Each load date is also a candidate run date.
    loaded_on = F.col("loaded_on")
    load_event = (
        F.col("week_sent"),
        F.date_add(loaded_on, 1),
        F.col("count"),
        F.lit(False),
    )
    run_event = (
        review_week_bounds(loaded_on)[0],
        loaded_on,
        F.lit(0).cast("long"),
        F.lit(True),
    )
    events = F.stack(F.lit(2), *load_event, *run_event).alias(
        "period_start", "run_date", "added", "is_run"
    )

    period_window = Window.partitionBy("period_start")
    start, end = review_week_bounds(F.col("run_date"))
    return (
        load_counts.select(events)
        .groupBy("period_start", "run_date")
        .agg(F.sum("added").alias("added"), F.bool_or("is_run").alias("is_run"))
        .withColumn(
            "attempts_loaded", F.sum("added").over(period_window.orderBy("run_date"))
        )
        .withColumn("attempts_final", F.sum("added").over(period_window))
        .filter("is_run")
        .select(
            "run_date",
            "period_start",
            end.alias("period_end"),
            period_label(start, end).alias("period_label"),
            "attempts_loaded",
            "attempts_final",
        )
    )
