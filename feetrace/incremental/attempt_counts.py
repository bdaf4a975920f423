"""Weekly attempt counts, updated incrementally from new and late-arriving warehouse rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feetrace.columns import ATTEMPT_KEY
from feetrace.operators.attempts import (
    sum_attempt_counts,
    count_weekly_attempts_per_user,
)
from feetrace.storage.paths import Folder, SharedPath
from feetrace.storage.tables import MergedTable


class AttemptCounts:
    """One row per week and attempt key, with the highest contributing batch id in `last_batch`.

    The table is partitioned by week, and a merge writes only the groups present in its batch.
    """

    def __init__(self, spark: SparkSession, folder: Folder) -> None:
        self._table = MergedTable(
            SharedPath(spark, folder), F.col("week_start"), _sum_attempt_counts
        )

    def merge(self, messages_df: DataFrame, batch_id: int) -> None:
        """Merge the counts from a batch of warehouse rows. Batches may arrive out of order."""
        counts = count_weekly_attempts_per_user(messages_df).withColumn(
            "last_batch", F.lit(batch_id)
        )
        self._table.merge(counts, {f"batch {batch_id}": 1})

    def read(self) -> DataFrame:
        """Return the counts across all merged batches."""
        return self._table.read()


def _sum_attempt_counts(counts: DataFrame) -> DataFrame:
    grouped = counts.groupBy("week_start", *ATTEMPT_KEY)
    return grouped.agg(*sum_attempt_counts(), F.max("last_batch").alias("last_batch"))
