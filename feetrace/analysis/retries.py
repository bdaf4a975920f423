"""Retries: how much they inflate the attempt counts, and how often they recover the fee."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feetrace.columns import COUNTRY
from feetrace.functions.messages import is_delivered
from feetrace.operators.attempts import get_attempts_with_payer
from feetrace.operators.ordered import DeduplicationSpec, assign_blocks, is_same_series
from feetrace.sources.tables import Source, open_tables
from feetrace.storage.scratch import materialize

_SERIES_KEY = (COUNTRY, "payer", "service_identifier2")


def retry_chains(
    spark: SparkSession, source: Source, longest_pause: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Count total and delivered retry chains by country and chain length.

    A chain is an initial attempt plus its retries. It ends with a delivered attempt, or when the
    same payer and keyword are not retried within `longest_pause`. Messages that were loaded more
    than once are deduplicated.
    """
    attempts = get_attempts_with_payer(
        open_tables(spark, source)["billing_transactions"]
    ).select(*_SERIES_KEY, "trx_id", "ts", is_delivered().alias("delivered"))
    max_gap = F.lit(longest_pause)
    block_counts = materialize(_count_chains_per_block(attempts, max_gap))
    complete_chains = block_counts.filter(F.col("cut").isNull()).drop("cut")
    merged_chains = _merge_partial_chains(
        block_counts.filter(F.col("cut").isNotNull()), max_gap
    )
    delivered_chains = F.when(F.col("delivered"), F.col("chains")).otherwise(0)
    return (
        complete_chains.unionByName(merged_chains)
        .groupBy(COUNTRY, "chain_length")
        .agg(
            F.sum("chains").alias("chains"),
            F.sum(delivered_chains).alias("delivered_chains"),
        )
    )


def _count_chains_per_block(attempts: DataFrame, max_gap: Column) -> DataFrame:
    """Count chains per block. The first and last may be partial, so `cut` records their bounds."""
    aggs = [F.min("ts").alias("ts"), F.bool_or("delivered").alias("delivered")]
    blocks, window = assign_blocks(
        attempts, _SERIES_KEY, ["ts", "trx_id"], DeduplicationSpec("trx_id", aggs)
    )
    is_retried = (
        ~F.col("delivered")
        & is_same_series(_SERIES_KEY, window, 1)
        & (F.lead("ts").over(window) <= F.col("ts") + max_gap)
    )
    last_attempts = blocks.withColumns(
        {
            "position": F.row_number().over(window),
            "block_start": F.first("ts").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "closes_block": F.lead("ts").over(window).isNull(),
            "retried": is_retried,
        }
    ).filter(~F.col("retried"))

    chain_length = F.col("position") - F.lag("position", default=0).over(window)
    is_first_chain = F.col("chain_length") == F.col("position")
    boundary = F.struct(
        F.struct(*_SERIES_KEY).alias("series"),
        "block",
        "position",
        F.when(is_first_chain, F.col("block_start")).alias("resumes_at"),
        F.col("ts").alias("ends_at"),
    )
    return (
        last_attempts.withColumn("chain_length", chain_length.cast("long"))
        .withColumn("cut", F.when(is_first_chain | F.col("closes_block"), boundary))
        .groupBy(COUNTRY, "chain_length", "delivered", "cut")
        .agg(F.count("*").alias("chains"))
    )


def _merge_partial_chains(partial_chains: DataFrame, max_gap: Column) -> DataFrame:
    """Merge partial chains (at most two per block) across block boundaries."""
    series_window = Window.partitionBy("cut.series").orderBy(
        "cut.block", "cut.position"
    )
    is_continuation = ~F.lag("delivered").over(series_window) & (
        F.col("cut.resumes_at") <= F.lag("cut.ends_at").over(series_window) + max_gap
    )
    return (
        partial_chains.withColumn("starts", ~is_continuation.eqNullSafe(True))
        .withColumn("chain", F.count_if("starts").over(series_window))
        .groupBy(COUNTRY, "cut.series", "chain")
        .agg(
            F.sum("chain_length").alias("chain_length"),
            F.bool_or("delivered").alias("delivered"),
        )
        .select(COUNTRY, "chain_length", "delivered", F.lit(1).alias("chains"))
    )
