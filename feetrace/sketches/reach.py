"""Approximate distinct counts of attempted and dropped phones, using mergeable sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feetrace.columns import COUNTRY
from feetrace.functions.dates import date_literal, week_start
from feetrace.operators.attempts import filter_billable_attempts
from feetrace.periods import Period
from feetrace.settings import DEFAULTS, Settings
from feetrace.sources.tables import Source, open_tables
from feetrace.storage.paths import Folder, SharedPath, folder_name
from feetrace.storage.scratch import resolve_output_folder
from feetrace.storage.tables import StoredTable

# Sketches of 2**14 entries have a standard error of 0.8%.
_SKETCH_BITS = 14


def _phone_hash() -> Column:
    """Hash the phone number so that sketches count empty strings instead of ignoring them."""
    return F.xxhash64("msisdn")


class DailyPhoneSketches:
    """One HyperLogLog sketch (at most 16 KB) per country and day, partitioned by day."""

    def __init__(self, spark: SparkSession, folder: Folder) -> None:
        self._table = StoredTable(SharedPath(spark, folder), F.col("day"))

    def refresh(self, transactions_df: DataFrame, period: Period | None = None) -> None:
        """Rebuild the sketches for the days in `period`, or for all days if it is None."""
        daily_df = (
            filter_billable_attempts(
                transactions_df, period, having=["ts", COUNTRY, "msisdn"]
            )
            .groupBy(COUNTRY, F.col("ts").cast("date").alias("day"))
            .agg(
                F.count("*").alias("attempts"),
                F.hll_sketch_agg(_phone_hash(), _SKETCH_BITS).alias("sketch"),
            )
        )
        self._table.overwrite(
            daily_df, None if period is None else map(folder_name, period.days)
        )

    def estimates(self) -> DataFrame:
        """Roll up stored sketches into daily, weekly and overall attempts and distinct phones."""
        day = F.col("day")
        period_starts = {
            "day": day,
            "week": week_start(day),
            "all": F.lit(None).cast("date"),
        }
        grains = F.map_from_arrays(
            F.lit(list(period_starts)), F.array(*period_starts.values())
        )
        return (
            self._table.read()
            .select("*", F.explode(grains).alias("grain", "period_start"))
            .groupBy(COUNTRY, "grain", "period_start")
            .agg(
                F.sum("attempts").alias("attempts"),
                F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("phones"),
            )
        )


def approx_attempted_phones(
    spark: SparkSession, source: Source, output: Folder | None = None
) -> DataFrame:
    """Write daily sketches to `phone_sketches` and estimate distinct phones per period."""
    sketches = DailyPhoneSketches(
        spark, resolve_output_folder(spark, output) / "phone_sketches"
    )
    sketches.refresh(open_tables(spark, source)["billing_transactions"])
    return sketches.estimates()


def approx_dropped_phones(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate, per gateway and week, how many of the previous week's phones had no attempts.

    Uses theta sketches, which support set difference. No subscription platform data is required.
    """
    group_keys = [COUNTRY, "gateway"]
    monday = F.col("monday")
    transactions_df = open_tables(spark, source).during(
        "billing_transactions", settings.history
    )
    weekly_df = (
        filter_billable_attempts(
            transactions_df, settings.history, having=[*group_keys, "msisdn"]
        )
        .groupBy(*group_keys, week_start(F.col("ts")).alias("monday"))
        .agg(F.theta_sketch_agg(_phone_hash(), _SKETCH_BITS).alias("sketch"))
    )
    week_window = Window.partitionBy(group_keys).orderBy(monday)
    has_next_week = F.lead(monday).over(week_window) == F.col("week_start")
    previous_count = F.theta_sketch_estimate("sketch")
    dropped_count = F.theta_sketch_estimate(F.theta_difference("sketch", "next_sketch"))
    return (
        weekly_df.withColumn("week_start", F.date_add(monday, 7))
        .withColumn(
            "next_sketch", F.when(has_next_week, F.lead("sketch").over(week_window))
        )
        .filter(F.col("week_start") <= date_literal(settings.week.start))
        .select(
            *group_keys,
            "week_start",
            previous_count.alias("previous_phones"),
            F.least(dropped_count, previous_count).alias("dropped_phones"),
        )
    )
