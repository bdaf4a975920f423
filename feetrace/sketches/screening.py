"""Fast screening for unbilled subscribers, without applying schedules, rules or link policies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feetrace.columns import COUNTRY, SUBSCRIPTION_KEY
from feetrace.operators.attempts import filter_billable_attempts
from feetrace.operators.linking import is_placeholder
from feetrace.operators.skew import Salt, join_lookup
from feetrace.plans.audit import Audit
from feetrace.settings import DEFAULTS, Settings
from feetrace.sources.tables import Source


def approx_unbilled_screen(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return active subscribers whose phone had no billing attempts during the week.

    Warehouse data is reduced to one 8-byte fingerprint per phone. As with a Bloom filter, a hash
    collision can hide an unbilled subscriber but never flag a billed one. Unlike a Bloom filter,
    the fingerprints do not have to fit on a single executor.
    """
    audit = Audit(spark, source, settings)
    join_key_exprs = [
        F.xxhash64(COUNTRY, "msisdn").alias("fingerprint"),
        is_placeholder("msisdn").alias("hidden"),
    ]
    attempts_df = filter_billable_attempts(audit.attempts, having=[COUNTRY, "msisdn"])
    subscribers_df = audit.subscribers.filter(F.col("msisdn").isNotNull()).select(
        "*", *join_key_exprs
    )
    fingerprints_df = attempts_df.select(*join_key_exprs).distinct()
    salt = Salt(F.col("hidden"), ["accountid"])
    unbilled_df = join_lookup(
        subscribers_df, fingerprints_df, ["fingerprint", "hidden"], "left_anti", salt
    )
    return unbilled_df.select(*SUBSCRIPTION_KEY, "msisdn", "gateway", "operator_code")
