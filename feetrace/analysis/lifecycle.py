"""Subscription lifecycle metrics: sign-ups, churn and time to first billing attempt."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feetrace.columns import COUNTRY, SUBSCRIPTION_KEY
from feetrace.functions.arrays import collect_map
from feetrace.functions.dates import (
    date_literal,
    period_dates,
    midnight,
    seconds_between,
)
from feetrace.functions.messages import is_delivered
from feetrace.operators.attempts import filter_billable_attempts
from feetrace.operators.linking import (
    LINK_KEY,
    message_salt,
    under_link_keys,
    with_link_key,
)
from feetrace.operators.ordered import with_running_aggregates
from feetrace.operators.skew import join_lookup, prefilter_by_keys
from feetrace.periods import Period
from feetrace.plans.audit import Audit
from feetrace.settings import DEFAULTS, Settings
from feetrace.sources.tables import Source
from feetrace.storage.scratch import pin_as_table

_DAY = timedelta(days=1)


def daily_active_base(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count daily active subscriptions per platform, from the start of the history to the run date.

    This helps distinguish a shrinking subscriber base from a billing fault. Each subscription emits
    one start and one end event regardless of its duration. Events that predate the history period
    are clamped to the day before it starts.
    """
    day_before_start = settings.history.start - _DAY
    day_after_end = settings.run_date + _DAY
    group_cols = [COUNTRY, "platform"]

    def clamp_event_date(ts_col: str) -> Column:
        day = F.coalesce(F.col(ts_col).cast("date"), date_literal(day_after_end))
        return F.least(
            F.greatest(day, date_literal(day_before_start)), date_literal(day_after_end)
        )

    event_dates = F.posexplode(
        F.array(clamp_event_date("createdate"), clamp_event_date("ended_at"))
    )
    daily_counts = (
        Audit(spark, source, settings)
        .spans.select(*group_cols, event_dates.alias("is_end", "day"))
        .groupBy(*group_cols, "day")
        .agg(
            F.sum(1 - F.col("is_end")).alias("started"), F.sum("is_end").alias("ended")
        )
        .groupBy(group_cols)
        .agg(collect_map("day", F.struct("started", "ended")).alias("by_day"))
    )
    net_change = F.col("started") - F.col("ended")
    return (
        daily_counts.withColumn(
            "day", F.explode(period_dates(Period(day_before_start, day_after_end)))
        )
        .withColumn("booked", F.try_element_at("by_day", "day"))
        .select(*group_cols, "day", "booked.*")
        .fillna(0, ["started", "ended"])
        .withColumn(
            "closing",
            F.sum(net_change).over(Window.partitionBy(group_cols).orderBy("day")),
        )
        .filter(F.col("day") > date_literal(day_before_start))
        .withColumn("opening", F.col("closing") - net_change)
        .select(*group_cols, "day", "opening", "started", "ended", "closing")
    )


def time_to_first_attempt(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute time to first attempt and payment for subscriptions created in the history period.

    Null means the event did not occur during the subscription's lifetime. The first attempt after
    each sign-up is found with a running minimum per link key, in descending time order.
    """
    audit = Audit(spark, source, settings)
    history_start = midnight(settings.history.start)
    ts = F.col("ts")
    output_cols = [*SUBSCRIPTION_KEY, "gateway", "operator_code", "createdate"]
    new_subscriptions = with_link_key(
        audit.spans.filter(F.col("createdate") >= history_start), audit.policy
    )
    sign_ups = pin_as_table(
        new_subscriptions.select(*output_cols, "link_key", "ended_at")
    )

    # Only the earliest attempts after a key's latest sign-up matter, so most rows aggregate away.
    latest_sign_ups = sign_ups.groupBy(*LINK_KEY).agg(
        F.max("createdate").alias("last_start")
    )
    messages = filter_billable_attempts(audit.transactions).filter(ts >= history_start)
    salt = message_salt(messages, audit.policy)
    # Drop attempts whose key matches no new subscription before the join to reduce the shuffle.
    candidates = prefilter_by_keys(
        under_link_keys(messages, audit.policy), sign_ups, LINK_KEY
    )
    attempts = (
        join_lookup(candidates, latest_sign_ups, LINK_KEY, "inner", salt)
        .groupBy(*LINK_KEY, F.least(ts, "last_start").alias("moment"))
        .agg(
            F.min(ts).alias("attempt"),
            F.min(F.when(is_delivered(), ts)).alias("delivery"),
        )
    )
    # Attempts have a null `accountid`, so they sort before sign-ups with the same timestamp and
    # are included in their running minimum.
    sign_up_events = sign_ups.withColumn("moment", F.col("createdate"))
    timeline = with_running_aggregates(
        attempts.unionByName(sign_up_events, allowMissingColumns=True),
        LINK_KEY,
        [F.desc("moment"), "accountid", "platform"],
        {"attempt": F.min, "delivery": F.min},
    )

    def seconds_to_event(event_col: str) -> Column:
        is_within_lifetime = F.col("ended_at").isNull() | (
            F.col(event_col) <= F.col("ended_at")
        )
        elapsed_seconds = seconds_between(F.col("createdate"), F.col(event_col))
        return F.when(is_within_lifetime, elapsed_seconds).alias(
            f"seconds_to_{event_col}"
        )

    subscriptions = timeline.filter(F.col("accountid").isNotNull())
    return subscriptions.select(
        *output_cols, seconds_to_event("attempt"), seconds_to_event("delivery")
    )
