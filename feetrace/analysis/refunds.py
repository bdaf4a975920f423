"""Reconciliation of refunds against erroneous charges."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feetrace.analysis.charges import billed_after_cancellation, double_charges
from feetrace.columns import COUNTRY
from feetrace.functions.messages import is_delivered, money_sum, payer
from feetrace.session import run_concurrently
from feetrace.settings import DEFAULTS, Settings
from feetrace.sources.tables import Source, Tables, open_tables


def refund_reconciliation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each double or post-cancellation charge with the amounts refunded and still owed.

    `state` is 'open' if nothing was refunded, and otherwise 'partial', 'settled' or 'overpaid'.
    """
    tables = open_tables(spark, source)
    duplicate_charges, post_cancellation_charges = run_concurrently(
        spark,
        [
            partial(double_charges, spark, tables),
            partial(billed_after_cancellation, spark, tables, settings),
        ],
    )
    columns = ["trx_id", COUNTRY, "payer", "tariff"]
    erroneous = (
        duplicate_charges.select(*columns, F.lit(True).alias("doubled"))
        .union(
            post_cancellation_charges.withColumn("payer", payer()).select(
                *columns, F.lit(False)
            )
        )
        .groupBy("trx_id")
        .agg(
            F.max(COUNTRY).alias(COUNTRY),
            F.max("payer").alias("payer"),
            F.bool_or("doubled").alias("double_charge"),
            F.bool_or(~F.col("doubled")).alias("after_cancellation"),
            F.max("tariff").alias("charged"),
        )
    )
    charged = F.col("charged")
    refunded = F.col("refunded")
    state = (
        F.when(refunded == 0, "open")
        .when(refunded < charged, "partial")
        .when(refunded == charged, "settled")
        .otherwise("overpaid")
    )
    owed = F.greatest(charged - refunded, F.lit(0)).cast("decimal(22,2)")
    reconciled = erroneous.join(_refunds_per_charge(tables), "trx_id", "left").fillna(
        0, ["refunded"]
    )
    return reconciled.withColumns({"owed": owed, "state": state})


def _refunds_per_charge(tables: Tables) -> DataFrame:
    """Sum the delivered refund messages and manual payouts for each charge.

    A refund message with multiple ledger entries is attributed to the charge in its latest entry.
    """
    ledger = tables["refund_ledger"]
    has_refund_message = F.col("refund_trx_id").isNotNull()
    delivered_refunds = (
        tables["billing_transactions"]
        .filter((F.col("tariff") < 0) & is_delivered())
        .groupBy(F.col("trx_id").alias("refund_trx_id"))
        .agg(F.max(-F.col("tariff")).alias("amount"))
    )
    messages = (
        ledger.filter(has_refund_message)
        .groupBy("refund_trx_id")
        .agg(F.max_by("charge_trx_id", "entry_id").alias("trx_id"))
        .join(delivered_refunds, "refund_trx_id")
    )
    payouts = ledger.filter(~has_refund_message & (F.col("payout") > 0)).distinct()
    refunds = messages.select("trx_id", "amount").union(
        payouts.select("charge_trx_id", "payout")
    )
    return refunds.groupBy("trx_id").agg(money_sum(F.col("amount")).alias("refunded"))
