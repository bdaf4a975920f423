"""Follow-up reports on subscribers with no billing attempts during the week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feetrace.columns import COUNTRY, RULE_KEY, SERVICE_KEY, SUBSCRIPTION_KEY
from feetrace.functions.dates import midnight
from feetrace.functions.identifiers import clean_phone
from feetrace.functions.messages import is_delivered
from feetrace.operators.attempts import (
    filter_billable_attempts,
    fill_missing_identifiers,
)
from feetrace.operators.linking import placeholder_salt, summarize_attempts
from feetrace.operators.report import count_active_per_service, join_service_members
from feetrace.operators.rules import attach_rules, rule_payload_field
from feetrace.operators.skew import join_lookup, salt_all
from feetrace.plans.audit import Audit
from feetrace.settings import DEFAULTS, Settings
from feetrace.sources.tables import Source
from feetrace.storage.paths import Folder
from feetrace.storage.publishing import publish
from feetrace.storage.scratch import resolve_output_folder, pin_as_table


def unbilled_subscribers(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: Folder | None = None,
) -> DataFrame:
    """Publish each team's unbilled subscribers to `unbilled/<week>/team=..` and return all rows.

    The latest prior attempt and payment distinguish billing that stopped from billing that never
    started. They are computed in the same warehouse scan as the week's billing status.
    """
    audit = Audit(spark, source, settings)
    ts = F.col("ts")
    is_before_week = ts < midnight(audit.week.start)
    subscribers = summarize_attempts(
        audit.scheduled,
        filter_billable_attempts(audit.transactions).filter(
            ts < midnight(audit.week.end)
        ),
        audit.policy,
        F.bool_or(~is_before_week).alias("billed"),
        F.max(ts).alias("last_attempt_at"),
        F.max(F.when(is_delivered(), ts)).alias("last_delivered_at"),
    )
    unbilled = subscribers.filter(~F.col("billed").eqNullSafe(True))
    report = join_service_members(
        audit.catalog, unbilled, salt_all("accountid")
    ).select(
        *SUBSCRIPTION_KEY,
        "msisdn",
        "tracking_id",
        *RULE_KEY,
        "frequency",
        rule_payload_field("handled_by"),
        "last_attempt_at",
        "last_delivered_at",
    )
    root = resolve_output_folder(spark, output) / "unbilled"
    return publish(report, root, audit.week.label, team="handled_by")


def unbilled_audit_sample(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    size: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Sample up to `size` unbilled subscribers per unmuted service for manual review.

    Rows are ranked by a hash of the seed and subscription key, so the sample is uniform and
    independent of input order and partitioning. Spark keeps only each task's top rows per service.
    """
    audit = Audit(spark, source, settings)
    unbilled = audit.totals.filter(F.col("total_transactions") == 0)
    population = pin_as_table(unbilled.select(*SERVICE_KEY, "accountid", "msisdn"))
    window = Window.partitionBy(*SERVICE_KEY).orderBy(
        F.xxhash64(F.lit(seed), *SUBSCRIPTION_KEY), "accountid"
    )
    sample = population.withColumn("draw", F.row_number().over(window)).filter(
        F.col("draw") <= size
    )
    services = attach_rules(count_active_per_service(population), audit.rules)
    return join_service_members(services, sample).select(
        *SERVICE_KEY,
        "draw",
        F.col("active_users").alias("unbilled_users"),
        "accountid",
        "msisdn",
    )


def unbilled_near_matches(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find unbilled subscribers whose phone has attempts under another id, keyword or format.

    These may be linking errors rather than billing errors.
    """
    audit = Audit(spark, source, settings)
    phone = clean_phone(F.col("msisdn"))
    phone_attempts = pin_as_table(
        fill_missing_identifiers(audit.attempts)
        .groupBy(COUNTRY, "msisdn", "service_identifier2")
        .agg(F.sum("total_transactions").alias("attempts"))
        .withColumn("phone", phone)
    )
    extra_keys = {
        "near_attempts": [],
        "same_text_attempts": ["msisdn"],
        "same_keyword_attempts": ["service_identifier2"],
    }
    unbilled = audit.totals.filter(F.col("total_transactions") == 0).withColumn(
        "phone", phone
    )
    for metric, columns in extra_keys.items():
        keys = [COUNTRY, "phone", *columns]
        totals = phone_attempts.groupBy(*keys).agg(F.sum("attempts").alias(metric))
        unbilled = join_lookup(
            unbilled,
            totals,
            keys,
            "left" if columns else "inner",
            placeholder_salt("phone"),
        )
    return unbilled.select(*SUBSCRIPTION_KEY, "msisdn", *extra_keys).fillna(
        0, list(extra_keys)
    )
