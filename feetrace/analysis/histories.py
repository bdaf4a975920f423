"""Analyze status and schedule change logs for history not visible in the current platform state."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feetrace.columns import SCHEDULE_KEY, SUBSCRIPTION_KEY
from feetrace.functions.dates import period_start_dates, midnight
from feetrace.operators.attempts import filter_billable_attempts
from feetrace.operators.linking import (
    LINK_KEY,
    count_by_link_key,
    message_salt,
    under_link_keys,
)
from feetrace.operators.skew import join_lookup, salt_all
from feetrace.operators.status_logs import (
    join_active_periods,
    covers_interval,
    normalize_platform_a_log,
    normalize_platform_b_log,
)
from feetrace.operators.subscribers import (
    clean_keywords,
    explode_active_weeks,
    with_ended_at,
)
from feetrace.periods import WEEK
from feetrace.plans.audit import Audit
from feetrace.plans.extracts import EXTRACTS
from feetrace.settings import DEFAULTS, Settings
from feetrace.sources.tables import Source, Tables
from feetrace.storage.scratch import pin_as_table

_BILLING_TERM_COLUMNS = ("billing_days", "price")
_SIDES = ("before", "after")


def subscription_active_periods(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each subscription's active periods, accounting for pauses and reactivations.

    Timestamps are in UTC, and `active_to` is null for an ongoing period.
    """
    audit = Audit(spark, source, settings)
    periods = join_active_periods(audit.spans, _union_platform_logs(audit.tables))
    return periods.select(*SUBSCRIPTION_KEY, "active_from", "active_to")


def review_membership_audit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find subscriptions that a weekly review wrongly excludes or wrongly counts as active all week.

    The review uses a subscription's current state, while this check uses its status log.
    `active_seconds` is how long it was actually active during the week.
    """
    audit = Audit(spark, source, settings)
    spans = audit.in_reviewed_countries(audit.spans)
    group_cols = ["week_start", *SUBSCRIPTION_KEY, "gateway", "operator_code"]
    start = F.col("week_start").cast("timestamp_ntz")
    end = start + F.lit(WEEK)
    overlap = F.least("active_to", end) - F.greatest("active_from", start)
    log_membership = (
        join_active_periods(spans, _union_platform_logs(audit.tables))
        .withColumn("week_start", F.explode(period_start_dates(settings.weeks)))
        .filter(overlap > F.lit(timedelta(0)))
        .select(
            *group_cols,
            covers_interval(start, end).alias("in_log"),
            overlap.alias("shared"),
        )
    )
    review_membership = explode_active_weeks(spans, settings.weeks).select(
        *group_cols, F.lit(True).alias("in_review")
    )
    is_member = {name: F.count_if(name) > 0 for name in ("in_log", "in_review")}
    return (
        log_membership.unionByName(review_membership, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            F.when(is_member["in_review"] & ~is_member["in_log"], "wrongly_counted")
            .when(is_member["in_log"] & ~is_member["in_review"], "wrongly_left_out")
            .alias("finding"),
            F.zeroifnull(F.sum("shared").cast("long")).alias("active_seconds"),
        )
        .filter(F.col("finding").isNotNull())
    )


def schedule_change_impact(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare attempts per subscriber in the week before and the week after each schedule change.

    Each week counts only subscribers who were active throughout it. A change is `complete` if both
    weeks fall between the start of the history period and the end of the run date.
    """
    audit = Audit(spark, source, settings)
    changes = pin_as_table(_schedule_changes(audit.tables["a_schedule_history"]))
    subscription_counts = pin_as_table(_active_subscriptions_by_window(audit, changes))
    billable_attempts = filter_billable_attempts(audit.transactions)
    salt = message_salt(billable_attempts, audit.policy)
    ts = F.col("ts")
    window_start = F.col("opens")
    attributed_attempts = (
        join_lookup(
            under_link_keys(billable_attempts, audit.policy),
            subscription_counts,
            LINK_KEY,
            "inner",
            salt,
        )
        .filter((ts >= window_start) & (ts < window_start + F.lit(WEEK)))
        .select("change_id", "side", F.col("subscriptions").alias("attempts"))
    )

    def sum_for_side(col_name: str, side: str) -> Column:
        return F.zeroifnull(F.sum(F.when(F.col("side") == side, F.col(col_name))))

    metrics = {}
    for side in _SIDES:
        subscribers = sum_for_side("subscriptions", side)
        attempts = sum_for_side("attempts", side)
        metrics |= {f"subscribers_{side}": subscribers, f"attempts_{side}": attempts}
        metrics[f"rate_{side}"] = F.try_divide(attempts, subscribers)
    totals = (
        subscription_counts.unionByName(attributed_attempts, allowMissingColumns=True)
        .unionByName(changes.select("change_id"), allowMissingColumns=True)
        .groupBy("change_id")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    min_date = settings.history.start + WEEK
    max_date = settings.run_date + timedelta(days=1) - WEEK
    is_complete = (
        F.col("effective_at")
        .between(midnight(min_date), midnight(max_date))
        .alias("complete")
    )
    return changes.join(totals, "change_id").select(
        *changes.columns, *metrics, is_complete
    )


def _union_platform_logs(tables: Tables) -> DataFrame:
    platform_a_log = tables["a_account_history"]
    platform_b_log = tables["b_subscription_history"]
    return normalize_platform_a_log(platform_a_log).union(
        normalize_platform_b_log(platform_b_log)
    )


def _active_subscriptions_by_window(audit: Audit, changes: DataFrame) -> DataFrame:
    """Count subscriptions active all week, per change, `side` (before or after) and link key."""
    effective_at = F.col("effective_at")
    window_start = F.col("opens")
    start_by_side = F.map_from_arrays(
        F.lit(list(_SIDES)), F.array(effective_at - F.lit(WEEK), effective_at)
    )
    windows = changes.withColumn("serviceid", F.col("serviceid").cast("string")).select(
        *SCHEDULE_KEY, "change_id", F.explode(start_by_side).alias("side", "opens")
    )
    accounts = clean_keywords(
        with_ended_at(EXTRACTS["platform_a"](audit.tables, None)), audit.policy
    )
    periods = join_active_periods(
        accounts, normalize_platform_a_log(audit.tables["a_account_history"])
    )
    joined = join_lookup(
        periods, windows, SCHEDULE_KEY, "inner", salt_all("accountid", "active_from")
    )
    active_subscriptions = joined.filter(
        covers_interval(window_start, window_start + F.lit(WEEK))
    )
    return count_by_link_key(
        active_subscriptions, audit.policy, ["change_id", "side", "opens"]
    )


def _schedule_changes(history: DataFrame) -> DataFrame:
    """Return entries whose billing terms differ from the previous one, with old and new values."""
    version_key = [*SCHEDULE_KEY, "effective_at"]
    schedule_window = Window.partitionBy(*SCHEDULE_KEY)
    return (
        history.dropna(subset=version_key)
        .groupBy(*version_key)
        .agg(
            F.max("change_id").alias("change_id"),
            F.max_by(F.struct(*_BILLING_TERM_COLUMNS), "change_id").alias("new"),
        )
        .withColumn("old", F.lag("new").over(schedule_window.orderBy("effective_at")))
        .filter(F.col("old") != F.col("new"))
        .select(
            *version_key,
            "change_id",
            *(
                F.col(version)[term].alias(f"{version}_{term}")
                for term in _BILLING_TERM_COLUMNS
                for version in ("old", "new")
            ),
        )
    )
