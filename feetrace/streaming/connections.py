"""Connection monitoring for falling delivery rates and gateway inactivity.

Both jobs keep a few rows of state per connection and day, regardless of message volume. Spark
creates one state store per shuffle partition, so start them with few shuffle partitions.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feetrace.columns import CONNECTION_KEY, COUNTRY
from feetrace.functions.dates import seconds_between, week_start
from feetrace.functions.messages import is_delivered
from feetrace.operators.attempts import filter_billable_attempts
from feetrace.storage.paths import Folder
from feetrace.storage.tables import ProgressMarkers, MergedTable, StoredTable
from feetrace.streaming.job import StreamJob


class DeliveryMonitor(StreamJob):
    """Track attempts and delivery rate per connection in 24-hour windows sliding every 6 hours."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: Folder) -> None:
        super().__init__(spark, folder)
        self._figures = MergedTable(
            self.folder / "figures",
            week_start(F.col("period_start")),
            _get_latest_metrics,
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return (
            filter_billable_attempts(messages, having=["ts"])
            .groupBy(F.window("ts", "24 hours", "6 hours"), *CONNECTION_KEY)
            .agg(
                F.count("*").alias("attempts"),
                F.count_if(is_delivered()).alias("delivered"),
            )
            .withColumn("period_start", F.col("window.start"))
            .select("period_start", *CONNECTION_KEY, "attempts", "delivered")
        )

    def store(self, batch_df: DataFrame, progress: ProgressMarkers) -> None:
        # A replayed batch must run again for Spark to commit its state. The merge is idempotent.
        self._figures.merge(batch_df)

    def result(self) -> DataFrame:
        rate = F.col("delivered") / F.col("attempts")
        return self._figures.read().withColumn("delivery_rate", rate)


def _get_latest_metrics(figures: DataFrame) -> DataFrame:
    """Return the latest counts per window and connection: the maximum, as counts only increase."""
    return figures.groupBy("period_start", *CONNECTION_KEY).agg(
        F.max("attempts").alias("attempts"), F.max("delivered").alias("delivered")
    )


class GatewaySilences(StreamJob):
    """Detect gaps longer than `max_gap` between consecutive attempts per country and gateway.

    Attempts are grouped into tumbling windows of that length. A reportable gap cannot fit inside
    one window, so only each window's first and last timestamps are kept. A late row can update
    those timestamps, shortening or splitting a gap.
    """

    output_mode = "complete"

    def __init__(
        self,
        spark: SparkSession,
        folder: Folder,
        max_gap: timedelta = timedelta(hours=12),
    ) -> None:
        super().__init__(spark, folder)
        self._tolerated = max_gap
        self._silences = StoredTable(self.folder / "silences")

    def prepare(self, messages: DataFrame) -> DataFrame:
        time_window = F.window("ts", f"{int(self._tolerated.total_seconds())} seconds")
        return (
            filter_billable_attempts(messages, having=["ts", COUNTRY, "gateway"])
            .groupBy(time_window, COUNTRY, "gateway")
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        )

    def store(self, batch_df: DataFrame, progress: ProgressMarkers) -> None:
        gateway_window = Window.partitionBy(COUNTRY, "gateway").orderBy("first_ts")
        gap_start = F.col("silent_from")
        gap_end = F.col("silent_until")
        gaps = batch_df.select(
            COUNTRY,
            "gateway",
            F.lag("last_ts").over(gateway_window).alias("silent_from"),
            F.col("first_ts").alias("silent_until"),
        )
        long_gaps = gaps.filter(gap_end > gap_start + F.lit(self._tolerated))
        self._silences.overwrite(
            long_gaps.withColumn("seconds", seconds_between(gap_start, gap_end))
        )

    def result(self) -> DataFrame:
        return self._silences.read()
