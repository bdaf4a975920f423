"""Subscriber-level alerts for overbilling and consecutive payment failures."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feetrace.columns import COUNTRY, MAX_EXPECTED_TRANSACTIONS, ROUTE_KEY, RULE_KEY
from feetrace.functions.cells import parse_bound
from feetrace.functions.dates import week_start
from feetrace.functions.messages import is_delivered
from feetrace.operators.attempts import (
    filter_billable_attempts,
    fill_missing_identifiers,
)
from feetrace.operators.rules import (
    select_best_rule,
    rule_payload_field,
    match_rules,
    prepare_rules,
)
from feetrace.operators.skew import (
    find_salt,
    sample_predicate,
    join_lookup,
    salt_all,
    prefilter_by_keys,
    estimate_partitions,
    run_with_row_count,
)
from feetrace.sources.tables import Source, open_tables
from feetrace.storage.paths import Folder
from feetrace.storage.scratch import pin_as_table
from feetrace.storage.tables import ProgressMarkers, MergedTable
from feetrace.streaming.job import StreamJob, state_partition

_PHONE_WEEK_KEY = ("week_start", COUNTRY, "msisdn", *RULE_KEY)
_STREAK_KEY = (COUNTRY, "msisdn", "service_identifier2")
# Up to this ratio of stored events to batch rows, filtering by key costs more than it saves.
_EVENTS_PER_ROW_THRESHOLD = 3


class OverbillingAlerts(StreamJob):
    """Flag phones whose weekly attempts for a service exceed the matching rule's maximum.

    Late rows are always counted, so the counts per phone, service and week never expire. They are
    stored in a table because Spark's state store would hold them in a fixed number of partitions,
    in memory by default. Each batch merges its counts into that table, then computes totals only
    for its own keys in the affected weeks. Parallelism scales with the size of the batch and of
    those weeks. The batch is not rescanned once its counts are stored.
    """

    def __init__(self, spark: SparkSession, folder: Folder, source: Source) -> None:
        super().__init__(spark, folder)
        self._rules = prepare_rules(open_tables(spark, source)["rule_sheet"])
        self._counts = MergedTable(
            self.folder / "counts", F.col("week_start"), _sum_attempts
        )
        self._alerts = MergedTable(
            self.folder / "alerts", F.col("week_start"), _get_latest_alerts
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return (
            filter_billable_attempts(
                fill_missing_identifiers(messages), having=["ts", "msisdn", *ROUTE_KEY]
            )
            .withColumn("week_start", week_start(F.col("ts")))
            .select(*_PHONE_WEEK_KEY)
        )

    def store(self, batch_df: DataFrame, progress: ProgressMarkers) -> None:
        batch_id = F.lit(max(progress.values())).cast("long")
        salt, attempt_count = run_with_row_count(
            batch_df, partial(find_salt, keys=_PHONE_WEEK_KEY, spread_by=[])
        )
        changes = _preaggregate_hot_keys(batch_df, salt.hot).withColumn(
            "last_batch", batch_id
        )
        self._counts.merge(_sum_attempts(changes, attempt_count), progress)

        is_new = F.col("last_batch") == batch_id
        new_df = self._counts.last_written().filter(is_new)
        weeks, new_count = run_with_row_count(new_df, self._counts.parts_of)
        previous_df = self._counts.pieces(weeks).filter(~is_new)
        # Size the shuffle for all previous rows: counting only the matches would run the filter twice.
        previous_count = previous_df.count()
        counts = (
            new_df.unionByName(prefilter_by_keys(previous_df, new_df, _PHONE_WEEK_KEY))
            if previous_count
            else new_df
        )
        totals = _with_totals(counts, new_count + previous_count).filter(is_new)

        limits = self._limits(new_df)
        num_partitions = estimate_partitions(new_df, new_count)
        totals_with_limits = join_lookup(
            totals, limits, ROUTE_KEY, salt=salt_all("msisdn"), tasks=num_partitions
        )
        alerts = totals_with_limits.filter(F.col("attempts") > F.col("maximum"))
        self._alerts.merge(
            alerts.select(*_PHONE_WEEK_KEY, "attempts", "rule_order", "maximum"),
            progress,
        )

    def result(self) -> DataFrame:
        return self._alerts.read()

    def _limits(self, counts: DataFrame) -> DataFrame:
        """Return each route's rule and maximum, materialized so Spark knows the result's size."""
        routes = counts.select(*ROUTE_KEY).distinct()
        limits = select_best_rule(match_rules(routes, self._rules), ROUTE_KEY).select(
            *ROUTE_KEY,
            "rule_order",
            parse_bound(rule_payload_field(MAX_EXPECTED_TRANSACTIONS)).alias("maximum"),
        )
        return pin_as_table(limits)


def _preaggregate_hot_keys(attempts: DataFrame, is_hot: Column) -> DataFrame:
    """Pre-aggregate attempts for hot keys to avoid skew; give every other row a count of 1."""
    hot_counts = (
        attempts.filter(is_hot)
        .groupBy(*_PHONE_WEEK_KEY)
        .agg(F.count("*").alias("attempts"))
    )
    return (
        attempts.filter(~is_hot)
        .withColumn("attempts", F.lit(1))
        .unionByName(hot_counts)
    )


def _sum_attempts(counts: DataFrame, most_rows: int | None = None) -> DataFrame:
    grouped = _repartition_by_phone_week(counts, most_rows).groupBy(*_PHONE_WEEK_KEY)
    return grouped.agg(
        F.sum("attempts").alias("attempts"), F.max("last_batch").alias("last_batch")
    )


def _with_totals(counts: DataFrame, most_rows: int) -> DataFrame:
    """Replace each row's `attempts` with the total for its key."""
    # Put msisdn first because it resolves most sort comparisons.
    key_window = Window.partitionBy("msisdn", "week_start", *ROUTE_KEY)
    return _repartition_by_phone_week(counts, most_rows).withColumn(
        "attempts", F.sum("attempts").over(key_window)
    )


def _get_latest_alerts(alerts: DataFrame) -> DataFrame:
    """Return the latest alert per key. Counts only increase, so the highest is the latest."""
    latest = F.max(F.struct("attempts", "rule_order", "maximum")).alias("newest")
    grouped = _repartition_by_phone_week(alerts).groupBy(*_PHONE_WEEK_KEY)
    return grouped.agg(latest).select(*_PHONE_WEEK_KEY, "newest.*")


def _repartition_by_phone_week(
    df: DataFrame, most_rows: int | None = None
) -> DataFrame:
    return df.repartition(estimate_partitions(df, most_rows), *_PHONE_WEEK_KEY)


class FailureStreaks(StreamJob):
    """Flag (phone, keyword) pairs with at least `min_failures` failures since their last payment.

    A late payment can split a streak at any point, so every failure since the last known payment
    is stored as a separate row. A phone that never pays therefore grows a shared table rather than
    a single task's state. Each batch is shuffled once, together with the stored events for its
    keys, and only its rows that can still affect a streak are added to the table. Stored events
    superseded by a payment are dropped during compaction. Streaks are recomputed and rewritten only
    for the batch's keys, unless the batch is about as large as the table.
    """

    def __init__(
        self, spark: SparkSession, folder: Folder, min_failures: int = 5
    ) -> None:
        super().__init__(spark, folder)
        self._least_failures = min_failures
        partition_expr = state_partition(*_STREAK_KEY)
        self._events = MergedTable(
            self.folder / "events", partition_expr, _filter_since_last_payment
        )
        self._streaks = MergedTable(
            self.folder / "streaks", partition_expr, _get_latest_streaks
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return filter_billable_attempts(
            messages, having=["ts", COUNTRY, "msisdn"]
        ).select(
            *_STREAK_KEY,
            F.when(is_delivered(), F.col("ts")).alias("last_delivered_at"),
            F.when(~is_delivered(), F.col("ts")).alias("failed_at"),
        )

    def store(self, batch_df: DataFrame, progress: ProgressMarkers) -> None:
        # A batch replayed after a crash may already have its rows in the events table.
        new_events = batch_df.limit(0) if self._events.has(progress) else batch_df
        events = new_events.withColumn("is_new", F.lit(True))
        if self._events.exists():
            sample, batch_count = run_with_row_count(batch_df, _materialize_key_sample)
            stored_events = self._events_for(batch_df, batch_count)
            is_hot, stored_count = run_with_row_count(
                stored_events, partial(_has_hot_key, also_sampled=sample)
            )
            events = events.unionByName(
                stored_events.withColumn("is_new", F.lit(False))
            )
            current_events = pin_as_table(
                _filter_since_last_payment(events, is_hot, batch_count + stored_count)
            )
        else:
            current_events = pin_as_table(_filter_since_last_payment(events))
        self._events.merge(current_events.filter("is_new").drop("is_new"), progress)
        streaks = current_events.groupBy(*_STREAK_KEY).agg(
            F.count("failed_at").alias("failures"),
            F.max("last_delivered_at").alias("last_delivered_at"),
            F.min("failed_at").alias("first_failed_at"),
            F.max("failed_at").alias("last_failed_at"),
        )
        self._streaks.merge(
            streaks.withColumn("batch", F.lit(max(progress.values())).cast("long")),
            progress,
        )

    def result(self) -> DataFrame:
        return (
            self._streaks.read()
            .filter(F.col("failures") >= self._least_failures)
            .drop("batch")
        )

    def _events_for(self, batch_df: DataFrame, row_count: int) -> DataFrame:
        """Return all stored events for the keys in `batch_df`.

        Other keys may be included, but only with all of their events.
        """
        stored_events = self._events.pieces()
        if stored_events.count() <= _EVENTS_PER_ROW_THRESHOLD * row_count:
            return stored_events
        keys = pin_as_table(batch_df.select(*_STREAK_KEY).distinct())
        return pin_as_table(self._events.pieces_for(keys))


def _get_latest_streaks(streaks: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct(*streaks.drop(*_STREAK_KEY).columns), "batch").alias(
        "latest"
    )
    return streaks.groupBy(*_STREAK_KEY).agg(latest).select(*_STREAK_KEY, "latest.*")


def _materialize_key_sample(events: DataFrame) -> DataFrame:
    return pin_as_table(events.filter(sample_predicate()).select(*_STREAK_KEY))


def _has_hot_key(events: DataFrame, also_sampled: DataFrame | None = None) -> Column:
    """Return a hot-key predicate based on a sample of `events` plus the keys in `also_sampled`."""

    def add_keys(sample: DataFrame) -> DataFrame:
        keys = sample.select(*_STREAK_KEY)
        return keys if also_sampled is None else keys.unionByName(also_sampled)

    return find_salt(events, _STREAK_KEY, spread_by=[], add_keys=add_keys).hot


def _filter_since_last_payment(
    events: DataFrame, is_hot: Column | None = None, count: int | None = None
) -> DataFrame:
    """Keep each key's last payment and the failures that follow it.

    The last payments of the few hot keys are broadcast to avoid shuffling their rows. Unless
    `is_hot` is given, the hot keys and the event `count` are computed in a single pass.
    """
    paid_at = F.col("last_delivered_at")
    failed_at = F.col("failed_at")
    last_paid_at = F.col("latest")
    if is_hot is None:
        is_hot, count = run_with_row_count(events, _has_hot_key)
    hot_events = events.filter(is_hot)
    last_payments = hot_events.groupBy(*_STREAK_KEY).agg(F.max(paid_at).alias("latest"))
    return (
        events.filter(~is_hot)
        .repartition(estimate_partitions(events, count), *_STREAK_KEY)
        .withColumn("latest", F.max(paid_at).over(Window.partitionBy(*_STREAK_KEY)))
        .unionByName(
            join_lookup(
                hot_events, F.broadcast(last_payments), _STREAK_KEY, nulls_match=True
            )
        )
        .filter(
            last_paid_at.isNull()
            | (paid_at == last_paid_at)
            | (failed_at > last_paid_at)
        )
        .drop("latest")
    )
