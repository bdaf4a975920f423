"""Detect incorrect billing: duplicate charges and charges made after cancellation."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feetrace.columns import COUNTRY
from feetrace.functions.messages import is_delivered
from feetrace.operators.attempts import (
    get_attempts_with_payer,
    filter_billable_attempts,
)
from feetrace.operators.linking import (
    LINK_KEY,
    message_salt,
    phone_key,
    split_by_tracking_id,
    tracking_id_key,
    under_link_keys,
    with_link_key,
)
from feetrace.operators.ordered import (
    DeduplicationSpec,
    find_adjacent_pairs,
    with_running_aggregates,
)
from feetrace.operators.skew import join_lookup
from feetrace.plans.audit import Audit
from feetrace.settings import DEFAULTS, Policy, Settings
from feetrace.sources.tables import Source, open_tables
from feetrace.storage.scratch import pin_as_table


def double_charges(
    spark: SparkSession, source: Source, within: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Find paid charges that closely follow one for the same fee, suggesting a duplicate run.

    Messages loaded into the warehouse more than once are deduplicated by `trx_id`.
    """
    partition_cols = [COUNTRY, "payer", "service_identifier2", "tariff"]
    charges = (
        get_attempts_with_payer(open_tables(spark, source)["billing_transactions"])
        .filter(is_delivered())
        .select(*partition_cols, "trx_id", "ts")
    )
    dedup_spec = DeduplicationSpec("trx_id", [F.min("ts").alias("ts")])
    is_within_interval = F.col("ts") <= F.col("previous_ts") + F.lit(within)
    duplicates = find_adjacent_pairs(
        charges, partition_cols, ["ts", "trx_id"], is_within_interval, dedup_spec
    )
    return duplicates.select(*charges.columns, "previous_trx_id", "previous_ts")


def billed_after_cancellation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find refund candidates: paid charges made after all the payer's prior subscriptions ended.

    `ended_at` is the latest end time among subscriptions started by the time of the charge. It is
    a running maximum per link key, which avoids a many-to-many join of charges and subscriptions.
    """
    audit = Audit(spark, source, settings)
    policy = audit.policy
    paid_attempts = filter_billable_attempts(audit.transactions, having=["ts"]).filter(
        is_delivered()
    )
    output_cols = [
        "trx_id",
        COUNTRY,
        "ts",
        "msisdn",
        "tracking_id",
        "gateway",
        "operator_code",
        "tariff",
    ]
    charges = paid_attempts.select(*output_cols, "service_identifier2", "platform")
    candidates = pin_as_table(
        _charges_after_subscription_end(charges, audit.spans, policy)
    )

    charge_events = under_link_keys(candidates, policy).select(*LINK_KEY, "ts")
    ended_spans = with_link_key(
        audit.spans.filter(F.col("ended_at").isNotNull()), policy
    )
    events = (
        join_lookup(
            ended_spans,
            charge_events.select(*LINK_KEY).distinct(),
            LINK_KEY,
            "left_semi",
        )
        .select(*LINK_KEY, F.col("createdate").alias("ts"), "ended_at")
        .unionByName(charge_events, allowMissingColumns=True)
        .groupBy(*LINK_KEY, "ts")
        .agg(F.max("ended_at").alias("covered_until"))
    )
    timeline = with_running_aggregates(
        events, LINK_KEY, ["ts"], {"covered_until": F.max}
    )
    for col_name, join_key in (
        ("by_phone", phone_key(policy)),
        ("by_id", tracking_id_key()),
    ):
        end_times = timeline.withColumnRenamed("covered_until", col_name)
        candidates = join_lookup(
            candidates.withColumn("link_key", join_key), end_times, [*LINK_KEY, "ts"]
        )
    ended_at = F.greatest("by_phone", "by_id")
    return candidates.filter(ended_at < F.col("ts")).select(
        *output_cols, ended_at.alias("ended_at")
    )


def _charges_after_subscription_end(
    charges: DataFrame, spans: DataFrame, policy: Policy
) -> DataFrame:
    """Prefilter to the few charges after a subscription ended that no open subscription covers."""
    ts = F.col("ts")
    candidates = charges.withColumn("after_an_end", F.lit(False))
    salt = message_salt(charges, policy)
    with_id, without_id = split_by_tracking_id(spans)
    for subscriptions, join_key in (
        (without_id, phone_key(policy)),
        (with_id, tracking_id_key()),
    ):
        bounds = (
            with_link_key(subscriptions, policy)
            .groupBy(*LINK_KEY)
            .agg(
                F.min(F.when(F.col("ended_at").isNull(), F.col("createdate"))).alias(
                    "open_since"
                ),
                F.min("ended_at").alias("first_end"),
            )
        )
        candidates = (
            join_lookup(
                candidates.withColumn("link_key", join_key), bounds, LINK_KEY, salt=salt
            )
            .filter(F.col("open_since").isNull() | (ts < F.col("open_since")))
            .withColumn(
                "after_an_end", F.col("after_an_end") | (F.col("first_end") < ts)
            )
            .drop("open_since", "first_end")
        )
    return candidates.filter("after_an_end").select(*charges.columns)
