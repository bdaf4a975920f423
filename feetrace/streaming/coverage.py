"""Incremental tracking of each service's unbilled subscribers during the week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feetrace.columns import SERVICE_KEY
from feetrace.operators.attempts import filter_billable_attempts
from feetrace.operators.linking import LINK_KEY, count_by_link_key, under_link_keys
from feetrace.operators.report import join_service_members
from feetrace.operators.skew import join_lookup
from feetrace.plans.audit import Audit
from feetrace.settings import DEFAULTS, Settings
from feetrace.sources.tables import Source
from feetrace.storage.paths import Folder
from feetrace.storage.scratch import pin_as_table
from feetrace.storage.tables import ProgressMarkers, MergedTable
from feetrace.streaming.job import StreamJob, state_partition

_METRIC_COLUMNS = (
    "active_users",
    "billed_users",
    "unbilled_users",
    "credited_attempts",
)


class LiveCoverage(StreamJob):
    """Count billed and unbilled subscribers per unmuted service for the week in `settings`.

    To track the current week, set the run date to next Monday.

    Subscribers are read from `source` on first start and saved as a snapshot of counts per link
    key. Restarts reuse the snapshot, so the baseline stays fixed throughout the week. Each batch
    is joined only to the subscribers with its link keys, and adds its deltas to each service.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: Folder,
        source: Source,
        settings: Settings = DEFAULTS,
    ) -> None:
        super().__init__(spark, f"{folder}/{settings.week.label}")
        self._audit = Audit(spark, source, settings)
        partition_expr = state_partition(*LINK_KEY)
        self._members = MergedTable(
            self.folder / "members", partition_expr, DataFrame.distinct
        )
        self._billed = MergedTable(
            self.folder / "billed", partition_expr, DataFrame.distinct
        )
        self._coverage = MergedTable(
            self.folder / "coverage", None, _sum_metrics_per_service
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        audit = self._audit
        if not self._members.exists():
            members = count_by_link_key(audit.scheduled, audit.policy, SERVICE_KEY)
            unmuted_members = join_service_members(audit.catalog, members)
            self._members.overwrite(unmuted_members.select(members.columns))
        subscriptions = F.col("subscriptions")
        baseline = _figures(
            self._members.read(),
            active_users=subscriptions,
            unbilled_users=subscriptions,
        )
        self._coverage.merge(baseline, {"members": 1})
        self._billed.merge(
            self._members.read().select(*LINK_KEY).limit(0), {"members": 1}
        )
        attempts = filter_billable_attempts(messages, audit.week)
        return under_link_keys(attempts, audit.policy).select(*LINK_KEY)

    def store(self, batch_df: DataFrame, progress: ProgressMarkers) -> None:
        attempt_counts = pin_as_table(
            batch_df.groupBy(*LINK_KEY).agg(F.count("*").alias("attempts"))
        )
        keys = attempt_counts.select(*LINK_KEY)
        subscriptions = F.col("subscriptions")
        already_billed = (
            self._billed.pieces_for(keys)
            .distinct()
            .withColumn("was_billed", F.lit(True))
        )
        attempt_counts = attempt_counts.join(already_billed, list(LINK_KEY), "left")
        newly_billed = F.when(F.col("was_billed"), 0).otherwise(subscriptions)
        changes = _figures(
            join_lookup(
                self._members.pieces_for(keys), attempt_counts, LINK_KEY, "inner"
            ),
            billed_users=newly_billed,
            unbilled_users=-newly_billed,
            credited_attempts=subscriptions * F.col("attempts"),
        )
        # Commit coverage first, so a batch replayed after a crash never computes its coverage
        # update with its own keys already marked as billed.
        self._coverage.merge(changes, progress)
        self._billed.merge(keys, progress)

    def result(self) -> DataFrame:
        return self._coverage.read()


def _figures(members: DataFrame, **metrics: Column) -> DataFrame:
    """Sum the given `metrics` per service, defaulting the other metric columns to zero."""
    return _sum_metrics_per_service(
        members.withColumns(dict.fromkeys(_METRIC_COLUMNS, F.lit(0)) | metrics)
    )


def _sum_metrics_per_service(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*SERVICE_KEY).agg(
        *(F.sum(name).alias(name) for name in _METRIC_COLUMNS)
    )
