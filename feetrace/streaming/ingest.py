"""Stream ingestion: deduplicated messages and weekly attempt counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feetrace.columns import ATTEMPT_KEY
from feetrace.operators.attempts import (
    filter_billable_attempts,
    sum_attempt_counts,
    count_weekly_attempts_per_user,
)
from feetrace.operators.skew import (
    coalesce_by_row_count,
    sample_predicate,
    detect_hot_keys,
    estimate_partitions,
    run_with_row_count,
)
from feetrace.session import collect_bounded
from feetrace.storage.paths import Folder
from feetrace.storage.scratch import pin_as_table
from feetrace.storage.tables import ProgressMarkers, MergedTable, StoredTable
from feetrace.streaming.job import StreamJob


class DistinctMessages(StreamJob):
    """Store messages partitioned by day, removing the duplicates caused by reloads.

    Duplicates differ only in `loaded_at`, so they share a day partition however far apart they
    arrive. Only batch rows for days already stored are checked, and only against those partitions,
    so no state has to track every message ever seen. Files are sorted by ID: the check scans the
    IDs within each day's range of those rows, and reads full rows only where an ID matches.

    Full rows are shuffled once, range-partitioned by day and ID, with a partition count that scales
    with the batch. This co-locates duplicates and limits the number of days each task writes.
    """

    def __init__(self, spark: SparkSession, folder: Folder) -> None:
        super().__init__(spark, folder)
        self._messages = StoredTable(
            self.folder / "messages",
            F.col("ts").cast("date"),
            [F.col("trx_id")],
            clustered=True,
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return messages.drop("loaded_at")

    def store(self, batch_df: DataFrame, progress: ProgressMarkers) -> None:
        table = self._messages
        if table.has(progress):
            return
        selected_ids, row_count = run_with_row_count(batch_df, self._picked_ids)
        # Deduplicate hot IDs first, since all duplicates of a message would go to a single task.
        is_hot = detect_hot_keys(
            batch_df, ["trx_id"], sample=selected_ids.filter("sampled")
        )
        candidates = (
            batch_df.filter(~is_hot)
            .union(batch_df.filter(is_hot).distinct())
            .withColumn("stored", F.lit(False))
        )
        if table.exists():
            stored_matches = self._possible_copies(selected_ids.filter("of_stored_day"))
            candidates = candidates.unionByName(
                stored_matches.withColumn("stored", F.lit(True))
            )
        dedup_key = ["day", "trx_id", *batch_df.drop("trx_id").columns]
        dedup_window = Window.partitionBy(*dedup_key).orderBy(F.desc("stored"))
        new_messages = (
            candidates.withColumn("day", F.col("ts").cast("date"))
            .repartitionByRange(estimate_partitions(batch_df, row_count), *dedup_key)
            .withColumn("copy", F.row_number().over(dedup_window))
            .filter((F.col("copy") == 1) & ~F.col("stored"))
        )
        table.append(new_messages.select(batch_df.columns), progress)

    def result(self) -> DataFrame:
        return self._messages.read()

    def _picked_ids(self, df: DataFrame) -> DataFrame:
        """Select the IDs for days already stored, plus a sample of all IDs, in a single pass."""
        flags = sample_predicate().alias("sampled"), self._messages.has_part().alias(
            "of_stored_day"
        )
        return pin_as_table(
            df.select("ts", "trx_id", *flags).filter("sampled OR of_stored_day")
        )

    def _possible_copies(self, ids: DataFrame) -> DataFrame:
        """Return the stored messages that `ids` may duplicate.

        The result is materialized because range partitioning reads its input twice.
        """
        matched_ids = _materialize_ids(self._stored_with(ids))
        stored_matches, row_count = run_with_row_count(
            self._stored_with(matched_ids), pin_as_table
        )
        # Many tiny partitions would make the batch's partitions look skewed, so Spark would resample them.
        return coalesce_by_row_count(stored_matches, row_count)

    def _stored_with(self, ids: DataFrame) -> DataFrame:
        bounds_df = ids.groupBy(self._messages.part).agg(
            F.min("trx_id"), F.max("trx_id")
        )
        daily_bounds = collect_bounded(bounds_df, "days in one batch")
        range_filter = " OR ".join(
            f"trx_id >= {low} AND trx_id <= {high}" for _, low, high in daily_bounds
        )
        stored_df = self._messages.read(day for day, _, _ in daily_bounds).filter(
            range_filter or "false"
        )
        return stored_df.join(ids, "trx_id", "left_semi")


def _materialize_ids(df: DataFrame) -> DataFrame:
    return pin_as_table(df.select("ts", "trx_id"))


class LiveAttemptCounts(StreamJob):
    """Maintain attempt counts per week, including the current one. Late rows update their own week."""

    def __init__(self, spark: SparkSession, folder: Folder) -> None:
        super().__init__(spark, folder)
        self._counts = MergedTable(
            self.folder / "counts", F.col("week_start"), _sum_weekly_counts
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return filter_billable_attempts(messages).drop("trx_id", "loaded_at")

    def store(self, batch_df: DataFrame, progress: ProgressMarkers) -> None:
        self._counts.merge(count_weekly_attempts_per_user(batch_df), progress)

    def result(self) -> DataFrame:
        return self._counts.read()


def _sum_weekly_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("week_start", *ATTEMPT_KEY).agg(*sum_attempt_counts())
