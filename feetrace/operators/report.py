"""Build the weekly report: a per-service histogram of subscribers by number of attempts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feetrace.columns import COUNTRY, SERVICE_KEY
from feetrace.functions.arrays import array_sum, collect_map
from feetrace.operators.linking import LINK_KEY, count_attempt_groups, count_by_link_key
from feetrace.operators.rules import attach_rules, drop_muted
from feetrace.operators.skew import Salt, join_lookup
from feetrace.session import collect_bounded
from feetrace.settings import Policy
from feetrace.storage.scratch import materialize


def drop_rows_without_service(subscribers: DataFrame) -> DataFrame:
    """Drop rows with a null gateway or operator, since a service requires both."""
    return subscribers.filter(
        F.col("gateway").isNotNull() & F.col("operator_code").isNotNull()
    )


def count_active_per_service(
    subscribers: DataFrame, *aggregates: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Count `active_users` (subscriptions, not phones) per service, plus any extra `aggregates`."""
    by_service = drop_rows_without_service(subscribers).groupBy(*by, *SERVICE_KEY)
    return by_service.agg(F.count("*").alias("active_users"), *aggregates)


def build_attempt_histogram(
    subscribers: DataFrame, attempts: DataFrame, policy: Policy, by: Sequence[str] = ()
) -> DataFrame:
    """Count `users` (the rows `link_attempts` would return) per service and number of `attempts`.

    To avoid materializing those rows, both sides are counted per link key and the counts are
    multiplied. `subscriptions` counts each subscription in its lowest bucket only, so it sums to
    the service's active users. `by` lists extra join and grouping columns, such as the week.
    """
    subscription_counts = count_by_link_key(subscribers, policy, [*by, *SERVICE_KEY])
    join_keys = [*by, *LINK_KEY]
    buckets_by_key = (
        count_attempt_groups(attempts, policy, [*by, "total_transactions"])
        .groupBy(*join_keys)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("total_transactions", "groups"))
            ).alias("all")
        )
    )
    subscriptions = F.col("subscriptions")
    return (
        subscription_counts.join(buckets_by_key, join_keys, "left")
        .select("*", F.posexplode_outer("all").alias("place", "one"))
        .groupBy(
            *by, *SERVICE_KEY, F.zeroifnull("one.total_transactions").alias("attempts")
        )
        .agg(
            F.sum(subscriptions * F.coalesce("one.groups", F.lit(1))).alias("users"),
            F.sum(F.when(F.col("place") > 0, 0).otherwise(subscriptions)).alias(
                "subscriptions"
            ),
        )
    )


def build_unmuted_histograms(
    histogram: DataFrame, rules: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return each unmuted service with its rule, `active_users` and a `users_by_attempts` map."""
    services = (
        drop_rows_without_service(histogram)
        .groupBy(*by, *SERVICE_KEY)
        .agg(
            F.sum("subscriptions").alias("active_users"),
            collect_map("attempts", "users").alias("users_by_attempts"),
        )
    )
    return drop_muted(attach_rules(services, rules, [*by, *SERVICE_KEY]))


def join_service_members(
    catalog: DataFrame, members: DataFrame, salt: Salt | None = None
) -> DataFrame:
    """Inner join `members` to the unmuted services in `catalog`."""
    return join_lookup(members, drop_muted(catalog), SERVICE_KEY, "inner", salt)


def pivot_histogram(histogram: DataFrame, rules: DataFrame) -> DataFrame:
    """Build the base report, from which every output layout can be derived cheaply.

    The result has one row per unmuted service. `buckets` holds 0 and every attempt count seen in
    the country, in ascending order, and `bucket_users` holds the corresponding user counts. Arrays
    keep the schema independent of the data. They stay small, since n distinct counts require about
    n * n / 2 attempts.
    """
    services = materialize(build_unmuted_histograms(histogram, rules))
    attempt_counts = F.explode(
        F.array_append(F.map_keys("users_by_attempts"), F.lit(0).cast("long"))
    )
    buckets = (
        services.select(COUNTRY, attempt_counts.alias("attempts"))
        .groupBy(COUNTRY)
        .agg(F.sort_array(F.collect_set("attempts")).alias("buckets"))
    )
    bucket_users = F.transform(
        "buckets",
        lambda n: F.coalesce(F.try_element_at("users_by_attempts", n), F.lit(0)),
    )
    return services.join(buckets, COUNTRY).select(
        *SERVICE_KEY,
        "active_users",
        "payload",
        "buckets",
        bucket_users.alias("bucket_users"),
    )


def to_long_report(report: DataFrame) -> DataFrame:
    """Convert the report to long format for querying, with one row per service and bucket."""
    bucket_cols = F.inline(F.arrays_zip("buckets", "bucket_users")).alias(
        "attempts", "users"
    )
    return report.select(*SERVICE_KEY, bucket_cols, "active_users", "payload.*")


def to_wide_report(report: DataFrame) -> DataFrame:
    """Convert the report to wide format for display, with one `trx_N` column per bucket.

    Only the short list of distinct buckets across all countries is collected, to name the columns.
    """
    buckets = collect_bounded(report.select(F.explode("buckets")).distinct(), "buckets")
    users_by_bucket = F.map_from_arrays("buckets", "bucket_users")
    bucket_cols = (
        F.zeroifnull(F.try_element_at("users", F.lit(n).cast("long"))).alias(f"trx_{n}")
        for n in sorted({0, *(bucket for (bucket,) in buckets)})
    )
    service_cols = [*SERVICE_KEY, "active_users", "payload.*"]
    return report.withColumn("users", users_by_bucket).select(
        *service_cols, *bucket_cols
    )


def sort_services(df: DataFrame) -> DataFrame:
    """Sort rows in report order: identifiers as text by code point, and frequency numerically."""
    return df.orderBy(*SERVICE_KEY)


def to_review_table(report: DataFrame) -> DataFrame:
    """Format the report for analysts, with expectations before counts and bucket 0 split out."""

    def drop_zero_bucket(array_col: str) -> Column:
        return F.slice(array_col, 2, F.size(array_col))

    return report.select(
        *(name for name in SERVICE_KEY if name != "frequency"),
        "payload.*",
        "active_users",
        F.col("bucket_users")[0].alias("users_without_transactions"),
        array_sum(drop_zero_bucket("bucket_users")).alias("users_with_transactions"),
        drop_zero_bucket("buckets").alias("buckets"),
        drop_zero_bucket("bucket_users").alias("bucket_users"),
    )


def fixed_bucket_counts(max_bucket: int) -> dict[str, Column]:
    """Build named aggregates counting subscriptions with 0 to `max_bucket` attempts, or more."""
    attempts = F.col("total_transactions")
    conditions = {f"trx_{n}": attempts == n for n in range(max_bucket + 1)}
    conditions["trx_over"] = attempts > max_bucket
    return {
        name: F.count_if(condition).alias(name)
        for name, condition in conditions.items()
    }
