"""Billing attempt frequencies per phone: quantiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feetrace.columns import CONNECTION_KEY, COUNTRY
from feetrace.functions.dates import week_start
from feetrace.operators.attempts import filter_billable_attempts
from feetrace.settings import DEFAULTS, Settings
from feetrace.sources.tables import Source, open_tables
from feetrace.storage.scratch import pin_as_table

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

_RANK_ACCURACY = 1_000  # Relative rank error is at most 0.1%
_NUM_COUNTERS = 4_096


def approx_attempt_quantiles(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate quantiles of weekly attempts per phone, by connection, to help set thresholds."""
    transactions_df = open_tables(spark, source).during(
        "billing_transactions", settings.history
    )
    quantiles = F.percentile_approx("count", list(QUANTILES.values()), _RANK_ACCURACY)
    return (
        filter_billable_attempts(
            transactions_df, settings.history, having=[*CONNECTION_KEY, "msisdn"]
        )
        .groupBy(*CONNECTION_KEY, "msisdn", week_start(F.col("ts")))
        .count()
        .groupBy(*CONNECTION_KEY)
        .agg(
            F.count("*").alias("observations"),
            F.max("count").alias("largest"),
            *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def approx_heavy_phones(
    spark: SparkSession, source: Source, least_percent: int = 1
) -> DataFrame:
    """Find heavy hitters: phones with at least `least_percent`% of their country's attempts.

    These indicate placeholder numbers or runaway billing.

    The first pass hashes each country's phones into a fixed number of counters. A heavy hitter's
    counter always reaches the threshold, and at most 100 counters per country can, so the second
    pass counts only the phones in those counters (Fang et al., "Computing Iceberg Queries
    Efficiently", 1998). The sketch only prunes candidates: there are no false negatives, and the
    counts are exact.
    """
    transactions_df = open_tables(spark, source)["billing_transactions"]
    attempts_df = filter_billable_attempts(
        transactions_df, having=[COUNTRY, "msisdn"]
    ).withColumn("counter", F.pmod(F.xxhash64("msisdn"), F.lit(_NUM_COUNTERS)))
    meets_threshold = 100 * F.col("count") >= least_percent * F.col("country_attempts")
    candidate_counters_df = pin_as_table(
        attempts_df.groupBy(COUNTRY, "counter")
        .count()
        .withColumn(
            "country_attempts", F.sum("count").over(Window.partitionBy(COUNTRY))
        )
        .filter(meets_threshold)
        .drop("count")
    )
    return (
        attempts_df.join(candidate_counters_df, [COUNTRY, "counter"])
        .groupBy(COUNTRY, "msisdn", "country_attempts")
        .count()
        .filter(meets_threshold)
        .withColumnRenamed("count", "attempts")
    )
