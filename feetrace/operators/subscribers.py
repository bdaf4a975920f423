"""Normalize and union the subscription tables of both platforms into one subscriber dataset."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feetrace.columns import (
    COUNTRY,
    NO_IDENTIFIER,
    NOT_SET,
    PLATFORM_B,
    SUBSCRIBER_COLUMNS,
    UNKNOWN,
)
from feetrace.functions.cells import fill_blank
from feetrace.functions.dates import UTC, period_start_dates, midnight, shift_timezone
from feetrace.functions.identifiers import (
    clean_keyword,
    gateway_from_code,
    gateway_from_group,
    normalize_identifiers,
    normalize_status,
    coalesce_or_unknown,
    platform_label,
)
from feetrace.periods import Period
from feetrace.settings import Policy

_IDENTIFIERS = (
    "accountid",
    "msisdn",
    "serviceid",
    "service_identifier1",
    "service_identifier2",
)


class Lifecycle(NamedTuple):
    """A platform's subscription timestamp columns, active status value and UTC offset."""

    created: str
    updated: str
    active_status: str
    utc_offset: timedelta


LIFECYCLE_A = Lifecycle("createdate", "updatedate", "A", timedelta(hours=8))
LIFECYCLE_B = Lifecycle("create_date_time", "update_date_time", "active", UTC)

# Platform B's dimension tables. Each is keyed by `id`, referenced by the foreign key `<name>_id`.
DIMENSIONS = (
    "gateway",
    "operator",
    "scenario_service",
    "product_distribution",
    "product",
)


def filter_active_throughout(
    df: DataFrame, period: Period, lifecycle: Lifecycle
) -> DataFrame:
    """Filter source rows to subscriptions that were active for all of `period`.

    Neither platform stores an end time, so the last update is used as a proxy. The bounds are
    converted to the source time zone, rather than the columns to UTC, to allow predicate pushdown.

    Spark does not re-evaluate filters pushed down to a database, but many databases ignore case
    or trailing spaces. A looser predicate is therefore pushed down only to reduce data transfer,
    and Spark does the exact binary comparison.
    """
    start = shift_timezone(midnight(period.start), UTC, lifecycle.utc_offset)
    end = shift_timezone(midnight(period.end), UTC, lifecycle.utc_offset)
    status = F.col("status")
    active = lifecycle.active_status
    updated_after_period = F.col(lifecycle.updated) >= end
    return df.filter(
        (F.col(lifecycle.created) < start)
        & (status.startswith(active) | updated_after_period)
        & F.when(updated_after_period, True).otherwise(
            status.cast("binary") == active.encode()
        )
    )


def join_account_service(account: DataFrame, service: DataFrame) -> DataFrame:
    """Left join platform A accounts to their services."""
    return account.join(service, [COUNTRY, "serviceid"], "left")


def join_subscription_dimensions(
    subscription: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Left join platform B subscriptions to each dimension table."""
    for name, table in dimensions.items():
        join_key = f"{name}_id"
        subscription = subscription.join(
            table.withColumnRenamed("id", join_key), join_key, "left"
        )
    return subscription


def normalize_platform_a_subscribers(
    account: DataFrame, service: DataFrame, period: Period | None = None
) -> DataFrame:
    """Map platform A accounts to the common subscriber schema, with timestamps in UTC.

    If `period` is given, keep only the accounts that were active throughout it.
    """
    if period is not None:
        account = filter_active_throughout(account, period, LIFECYCLE_A)
    mapped = join_account_service(account, service).withColumns(
        {
            "platform": platform_label(F.col("alt_platform")),
            "msisdn": F.col("mphone"),
            "createdate": shift_timezone(
                F.col("createdate"), LIFECYCLE_A.utc_offset, UTC
            ),
            "updatedate": shift_timezone(
                F.col("updatedate"), LIFECYCLE_A.utc_offset, UTC
            ),
            "gateway": gateway_from_group(F.col("servicegroup")),
            "operator_code": F.col("moperator"),
            "service_identifier1": F.col("shortcode"),
            "service_identifier2": F.col("smskeyword"),
            "tracking_id": F.lit(None).cast("string"),
        }
    )
    return normalize_identifiers(mapped.select(*SUBSCRIBER_COLUMNS), _IDENTIFIERS)


def normalize_platform_b_subscribers(
    subscription: DataFrame,
    dimensions: Mapping[str, DataFrame],
    period: Period | None = None,
) -> DataFrame:
    """Map platform B subscriptions to the common subscriber schema.

    If `period` is given, keep only the subscriptions that were active throughout it. The country
    comes from the operator dimension, and rows with a null country are dropped.
    """
    if period is not None:
        subscription = filter_active_throughout(subscription, period, LIFECYCLE_B)
    joined = join_subscription_dimensions(subscription, dimensions)
    mapped = joined.filter(F.col(COUNTRY).isNotNull()).withColumns(
        {
            "platform": F.lit(PLATFORM_B),
            "accountid": F.col("subscription_id"),
            "createdate": F.col("create_date_time"),
            "updatedate": F.col("update_date_time"),
            "gateway": gateway_from_code(F.col("code")),
            "operator_code": F.col("fqn"),
            "serviceid": F.coalesce("scenario_service_id", F.lit(NOT_SET)),
            "service_identifier1": coalesce_or_unknown(
                "product_identifier_1", "service_name"
            ),
            "service_identifier2": fill_blank(F.col("product_identifier_2"), UNKNOWN),
        }
    )
    return normalize_identifiers(mapped.select(*SUBSCRIBER_COLUMNS), _IDENTIFIERS)


def union_subscribers(*platform_dfs: DataFrame) -> DataFrame:
    """Union all platforms' subscribers, normalize statuses and fill null service identifiers.

    Rows are not deduplicated: a phone number with three subscriptions owes three fees.
    """
    status = F.col("status")
    normalized_status = F.when(
        F.col("platform") == PLATFORM_B, normalize_status(status)
    )
    return (
        reduce(DataFrame.unionByName, platform_dfs)
        .withColumn("status", normalized_status.otherwise(status))
        .fillna(NO_IDENTIFIER, ["service_identifier1", "service_identifier2"])
    )


def filter_countries(df: DataFrame, countries: DataFrame | Iterable[str]) -> DataFrame:
    """Filter `df` to `countries`, given as a DataFrame or an iterable of country codes."""
    if isinstance(countries, DataFrame):
        return df.join(countries, COUNTRY, "left_semi")
    return df.filter(F.col(COUNTRY).isin(list(countries)))


def clean_keywords(subscribers: DataFrame, policy: Policy) -> DataFrame:
    """Normalize each subscription's keyword to match its country's billing messages."""
    keyword = F.coalesce("service_identifier2", F.lit(NO_IDENTIFIER))
    return subscribers.withColumn(
        "service_identifier2", clean_keyword(keyword, F.col(COUNTRY), policy)
    )


def with_ended_at(subscribers: DataFrame) -> DataFrame:
    """Add `ended_at`, which is null for active subscriptions. Expects raw platform statuses.

    `ended_at` is never earlier than `createdate`. Rows with a null `createdate` have no defined
    span and are dropped.
    """
    active_status = F.when(
        F.col("platform") == PLATFORM_B, LIFECYCLE_B.active_status
    ).otherwise(LIFECYCLE_A.active_status)
    has_ended = ~F.col("status").eqNullSafe(active_status)
    return subscribers.filter(F.col("createdate").isNotNull()).withColumn(
        "ended_at", F.when(has_ended, F.greatest("createdate", "updatedate"))
    )


def explode_active_weeks(spans: DataFrame, weeks: Sequence[Period]) -> DataFrame:
    """Explode each subscription into one row per fully active week, adding `week_start`."""
    week_start = F.col("week_start")
    ended_at = F.col("ended_at")
    return spans.withColumn("week_start", F.explode(period_start_dates(weeks))).filter(
        (F.col("createdate") < week_start.cast("timestamp_ntz"))
        & (
            ended_at.isNull()
            | (ended_at >= F.date_add(week_start, 7).cast("timestamp_ntz"))
        )
    )
