"""Link billing attempts to subscriptions.

A subscription with a tracking id matches only the attempts with that id. One without a tracking id
matches by phone, using its country's matching policy. Both cases are handled by a single equi-join
on a link key: each subscription has one link key and each attempt has two.

A key can have many subscriptions and many attempts. To avoid a many-to-many row explosion, attempts
are always aggregated per key before the join, and pairs are counted rather than materialized.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feetrace.columns import (
    ATTEMPT_COUNTS,
    COUNTRY,
    MASKED_PHONE,
    SUBSCRIPTION_KEY,
    UNKNOWN,
)
from feetrace.functions.dates import date_literal, week_start
from feetrace.functions.identifiers import coalesce_or_unknown
from feetrace.functions.messages import is_delivered
from feetrace.operators.attempts import filter_billable_attempts, sum_attempt_counts
from feetrace.operators.skew import Salt, find_salt, join_lookup, repeat_rows
from feetrace.operators.subscribers import explode_active_weeks
from feetrace.periods import Period
from feetrace.settings import PhoneMatch, Policy

LINK_KEY = (COUNTRY, "link_key")

_TRACKING_ID_PREFIX = "#"  # Avoids collisions with phone keys, which start with a digit
UNKNOWN_ID_KEY = _TRACKING_ID_PREFIX + UNKNOWN


def tracking_id_key() -> Column:
    """Build the join key for linking by tracking id."""
    return F.concat(F.lit(_TRACKING_ID_PREFIX), coalesce_or_unknown("tracking_id"))


def phone_match_keys() -> dict[PhoneMatch, Column]:
    """Build the phone join key for each match mode. A key is null if any component is null.

    Phone and keyword are length-prefixed so that different values cannot produce the same key.
    """

    def length_prefixed(part: Column | str) -> Column:
        return F.concat(F.octet_length(part).cast("string"), F.lit(":"), part)

    phone = length_prefixed("msisdn")
    keyword = length_prefixed(coalesce_or_unknown("service_identifier2"))
    return {
        PhoneMatch.PHONE: phone,
        PhoneMatch.PHONE_KEYWORD: F.concat(phone, keyword),
        PhoneMatch.PHONE_KEYWORD_PLATFORM: F.concat(phone, keyword, "platform"),
    }


def phone_key(policy: Policy) -> Column:
    """Build the phone join key using the match mode configured for each row's country."""
    keys, country = phone_match_keys(), F.col(COUNTRY)
    key = keys[policy.default_phone_match]
    for country_code, match_mode in policy.phone_match.items():
        key = F.when(country == country_code, keys[match_mode]).otherwise(key)
    return key


def is_placeholder(key: str = "link_key") -> Column:
    """Check if a link key or phone is a placeholder: null, the masked phone or id 'Unknown'."""
    return (
        F.isnull(key)
        | F.col(key).contains(MASKED_PHONE)
        | (F.col(key) == UNKNOWN_ID_KEY)
    )


def placeholder_salt(
    key: str = "link_key", spread_by: Sequence[str] = ("accountid",)
) -> Salt:
    """Build a `Salt` that treats placeholder values in the `key` column as hot keys."""
    return Salt(is_placeholder(key), spread_by)


def message_salt(messages: DataFrame, policy: Policy) -> Salt:
    """Build a `Salt` for the hot link keys in `messages`."""
    return find_salt(
        messages, LINK_KEY, ["trx_id", "ts"], partial(under_link_keys, policy=policy)
    )


def split_by_tracking_id(subscribers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split subscriptions into those linked by tracking id and those linked by phone."""
    has_id = F.col("tracking_id").isNotNull()
    return subscribers.filter(has_id), subscribers.filter(~has_id)


def with_link_key(subscribers: DataFrame, policy: Policy) -> DataFrame:
    """Add `link_key` to each subscription. Those with a tracking id never fall back to phone."""
    id_key = F.when(F.col("tracking_id").isNotNull(), tracking_id_key())
    return subscribers.withColumn("link_key", id_key.otherwise(phone_key(policy)))


def under_link_keys(attempts: DataFrame, policy: Policy) -> DataFrame:
    """Explode each message or attempt group into one row per candidate `link_key`."""
    return attempts.withColumn(
        "link_key", F.explode(F.array(tracking_id_key(), phone_key(policy)))
    )


def count_by_link_key(
    subscribers: DataFrame, policy: Policy, by: Sequence[str] = ()
) -> DataFrame:
    """Count `subscriptions`, grouped by link key and the `by` columns."""
    group_cols = dict.fromkeys([*by, *LINK_KEY])
    keyed = with_link_key(subscribers, policy)
    return keyed.groupBy(*group_cols).agg(F.count("*").alias("subscriptions"))


def summarize_attempts(
    subscribers: DataFrame, attempts: DataFrame, policy: Policy, *aggregates: Column
) -> DataFrame:
    """Add the `aggregates` of each subscription's attempts, or nulls if it has no attempts."""
    attempts_by_key = (
        under_link_keys(attempts, policy).groupBy(*LINK_KEY).agg(*aggregates)
    )
    return _join_on_link_key(subscribers, attempts_by_key, policy)


def sum_attempts_per_subscription(
    subscribers: DataFrame, attempts: DataFrame, policy: Policy
) -> DataFrame:
    """Return one row per subscription, with counts summed across its attempt groups."""
    with_counts = summarize_attempts(
        subscribers, attempts, policy, *sum_attempt_counts()
    )
    return with_counts.fillna(0, list(ATTEMPT_COUNTS))


def count_attempt_groups(
    attempts: DataFrame, policy: Policy, by: Sequence[str]
) -> DataFrame:
    """Count attempt `groups`, grouped by link key and the `by` columns.

    The 'Unknown' key holds most of a country's groups, but they have few distinct attempt counts.
    """
    keyed = under_link_keys(attempts, policy)
    return keyed.groupBy(*LINK_KEY, *by).agg(F.count("*").alias("groups"))


def link_attempts(
    subscribers: DataFrame, attempts: DataFrame, policy: Policy
) -> DataFrame:
    """Return a row per subscription and matching attempt group, or one with zeros if unmatched."""
    group_counts = count_attempt_groups(attempts, policy, ATTEMPT_COUNTS)
    unmatched_defaults = {**dict.fromkeys(ATTEMPT_COUNTS, 0), "groups": 1}
    linked = _join_on_link_key(subscribers, group_counts, policy).fillna(
        unmatched_defaults
    )
    repeated = repeat_rows(
        linked, "groups", spread_by=[*SUBSCRIPTION_KEY, *ATTEMPT_COUNTS]
    )
    return repeated.select(*subscribers.columns, *ATTEMPT_COUNTS)


def sum_weekly_attempts_per_subscription(
    spans: DataFrame, transactions: DataFrame, weeks: Sequence[Period], policy: Policy
) -> DataFrame:
    """Compute `sum_attempts_per_subscription` for each of the `weeks` that a subscription spans.

    `weeks` must be consecutive. `earlier_totals` and `earlier_deliveries` hold the counts from the
    subscription's earlier rows, oldest first. Weekly counts are packed into one row per link key,
    so subscriptions are joined once rather than once per week.
    """
    period = Period(weeks[0].start, weeks[-1].end)

    def week_index(time_col: str) -> Column:
        return (
            F.datediff(week_start(F.col(time_col)), date_literal(period.start)) / 7
        ).cast("int")

    billable = filter_billable_attempts(transactions, period).withColumns(
        {"week": week_index("ts"), "paid": is_delivered()}
    )
    week_conditions = [F.col("week") == index for index in range(len(weeks))]
    with_counts = summarize_attempts(
        spans,
        billable,
        policy,
        F.array(*(F.count_if(in_week) for in_week in week_conditions)).alias("totals"),
        F.array(
            *(F.count_if(in_week & F.col("paid")) for in_week in week_conditions)
        ).alias("deliveries"),
    )
    zeros = F.array_repeat(F.lit(0).cast("long"), len(weeks))
    totals = F.coalesce("totals", zeros)
    deliveries = F.coalesce("deliveries", zeros)
    current_week = week_index("week_start")
    first_week = F.greatest(week_index("createdate") + 1, F.lit(0))
    return explode_active_weeks(with_counts, weeks).select(
        "week_start",
        *spans.columns,
        totals[current_week].alias("total_transactions"),
        deliveries[current_week].alias("delivered_transactions"),
        F.slice(totals, first_week + 1, current_week - first_week).alias(
            "earlier_totals"
        ),
        F.slice(deliveries, first_week + 1, current_week - first_week).alias(
            "earlier_deliveries"
        ),
    )


def _join_on_link_key(
    subscribers: DataFrame, attempts_by_key: DataFrame, policy: Policy
) -> DataFrame:
    keyed = with_link_key(subscribers, policy)
    return join_lookup(keyed, attempts_by_key, LINK_KEY, salt=placeholder_salt()).drop(
        "link_key"
    )
