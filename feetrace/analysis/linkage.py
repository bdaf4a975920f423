"""Linkage of attempts to subscribers, used to explain differences between the control totals."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feetrace.columns import (
    ATTEMPT_COUNTS,
    ATTEMPT_KEY,
    CONNECTION_KEY,
    COUNTRY,
    UNKNOWN,
)
from feetrace.operators.attempts import sum_attempt_counts
from feetrace.operators.linking import (
    LINK_KEY,
    count_by_link_key,
    is_placeholder,
    phone_key,
    phone_match_keys,
    placeholder_salt,
    split_by_tracking_id,
    under_link_keys,
)
from feetrace.operators.skew import Salt, join_lookup
from feetrace.plans.audit import Audit
from feetrace.settings import DEFAULTS, Settings
from feetrace.sources.tables import Source
from feetrace.storage.scratch import pin_as_table


def with_owner_counts(audit: Audit) -> DataFrame:
    """Return the attempt groups of reviewed countries with their matching subscription counts."""
    with_id, without_id = split_by_tracking_id(audit.scheduled)
    phone_counts = count_by_link_key(without_id, audit.policy)
    id_counts = with_id.groupBy(COUNTRY, "tracking_id").agg(
        F.count("*").alias("by_tracking_id")
    )
    groups = audit.in_reviewed_countries(audit.attempt_groups)
    groups = groups.withColumn("link_key", phone_key(audit.policy))
    phone_counts = phone_counts.withColumnRenamed("subscriptions", "by_phone")
    groups = join_lookup(
        groups, phone_counts, LINK_KEY, salt=placeholder_salt(spread_by=ATTEMPT_KEY)
    )
    return (
        _salted_join_by_id(groups, id_counts)
        .fillna(0, ["by_tracking_id", "by_phone"])
        .withColumn("claims", F.col("by_tracking_id") + F.col("by_phone"))
    )


def _salted_join_by_id(groups: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join on country and tracking id, always salting 'Unknown' because most groups have it."""
    salt = Salt(F.col("tracking_id") == UNKNOWN, spread_by=["msisdn"])
    return join_lookup(groups, lookup, [COUNTRY, "tracking_id"], salt=salt)


def orphan_attempts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the week's attempt groups that match no subscriber who was active all week.

    `known_subscriber` distinguishes subscribers who joined or left in the meantime from phone
    numbers and ids that never appear on either platform.
    """
    audit = Audit(spark, source, settings)
    orphans = with_owner_counts(audit).filter(F.col("claims") == 0)
    identities = pin_as_table(audit.spans.select(COUNTRY, "msisdn", "tracking_id"))

    def build_lookup(column: str) -> DataFrame:
        return identities.select(
            COUNTRY, column, F.lit(True).alias(f"known_{column}")
        ).distinct()

    salt = placeholder_salt("msisdn", ATTEMPT_KEY)
    orphans = join_lookup(
        orphans, build_lookup("msisdn"), [COUNTRY, "msisdn"], salt=salt
    )
    orphans = _salted_join_by_id(
        orphans, build_lookup("tracking_id").filter(F.col("tracking_id") != UNKNOWN)
    )
    is_known = F.coalesce("known_msisdn", "known_tracking_id", F.lit(False))
    return orphans.select(
        *ATTEMPT_KEY, *ATTEMPT_COUNTS, is_known.alias("known_subscriber")
    )


def shared_attempt_credit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return attempt groups credited to multiple subscriptions, some of which may be unbilled."""
    excess = F.col("total_transactions") * (F.col("claims") - 1)
    return (
        with_owner_counts(Audit(spark, source, settings))
        .filter(F.col("claims") > 1)
        .select(
            *ATTEMPT_KEY,
            "total_transactions",
            "by_tracking_id",
            "by_phone",
            excess.alias("excess_transactions"),
        )
    )


def rerouted_attempts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the week's attempts whose gateway or operator differs from their subscription's.

    These indicate failover gateways and ported numbers. Each such route forms a separate attempt
    group, which double-counts the subscriber in the report; so does a route that is null on one
    side. Rows flagged `by_placeholder` matched on the id 'Unknown' or the masked phone number, and
    are mostly unrelated traffic.
    """
    audit = Audit(spark, source, settings)
    renames = {"gateway": "used_gateway", "operator_code": "used_operator_code"}
    subscription_counts = count_by_link_key(
        audit.scheduled, audit.policy, CONNECTION_KEY
    )
    routes = (
        under_link_keys(audit.attempts, audit.policy)
        .groupBy(*LINK_KEY, *renames)
        .agg(*sum_attempt_counts())
        .withColumnsRenamed(renames)
    )
    credited_sums = (
        F.sum(F.col("subscriptions") * F.col(c)).alias(c) for c in ATTEMPT_COUNTS
    )
    return (
        join_lookup(subscription_counts, routes, LINK_KEY, "inner")
        .filter(
            reduce(
                or_,
                (
                    ~F.col(left).eqNullSafe(F.col(right))
                    for left, right in renames.items()
                ),
            )
        )
        .groupBy(
            *CONNECTION_KEY, *renames.values(), is_placeholder().alias("by_placeholder")
        )
        .agg(F.sum("subscriptions").alias("subscriptions"), *credited_sums)
    )


def link_policy_comparison(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the `PhoneMatch` policies per country for subscriptions without a tracking id.

    A policy that is too strict inflates `unbilled`; one that is too loose inflates `multi_matched`.
    """
    audit = Audit(spark, source, settings)
    policies = (
        F.struct(F.lit(match.value).alias("policy"), key.alias("link_key"))
        for match, key in phone_match_keys().items()
    )
    exploded_policies = F.inline(F.array(*policies))
    join_keys = ["policy", *LINK_KEY]
    attempt_totals = (
        audit.attempt_groups.select(COUNTRY, "total_transactions", exploded_policies)
        .groupBy(join_keys)
        .agg(F.count("*").alias("groups"), F.sum("total_transactions").alias("credit"))
    )
    _, without_id = split_by_tracking_id(audit.scheduled)
    subscriptions = without_id.select(COUNTRY, "accountid", exploded_policies)
    return (
        join_lookup(subscriptions, attempt_totals, join_keys, salt=placeholder_salt())
        .fillna(0, ["groups", "credit"])
        .groupBy(COUNTRY, "policy")
        .agg(
            F.count("*").alias("subscriptions"),
            F.count_if(F.col("groups") == 0).alias("unbilled"),
            F.count_if(F.col("groups") > 1).alias("multi_matched"),
            F.sum("credit").alias("credited_transactions"),
        )
    )
