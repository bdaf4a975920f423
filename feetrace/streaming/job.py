"""Source, storage and checkpoint handling shared by all streaming jobs."""

from __future__ import annotations

import os
from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feetrace.sources.schemas import SCHEMAS
from feetrace.sources.tables import FAIL_ON_BAD_FILES, READ_FILES_OF_ANY_AGE
from feetrace.storage.paths import Folder, SharedPath
from feetrace.storage.tables import ProgressMarkers

# Keyed state is hash-partitioned so that a small batch only reads a few partitions.
_NUM_STATE_PARTITIONS = 16


def state_partition(*key_columns: str) -> Column:
    """Return an expression that hashes the key columns to a state partition."""
    return F.pmod(F.xxhash64(*key_columns), F.lit(_NUM_STATE_PARTITIONS))


def read_messages(
    spark: SparkSession, input_dir: Folder, files_per_batch: int | None = None
) -> DataFrame:
    """Stream billing messages from the Parquet files arriving in `input_dir`."""
    reader = spark.readStream.schema(SCHEMAS["billing_transactions"])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.options(**FAIL_ON_BAD_FILES, **READ_FILES_OF_ANY_AGE).parquet(
        os.fspath(input_dir)
    )


class StreamJob(ABC):
    """Base class for streaming jobs that keep their tables and checkpoint in one folder.

    Spark replays a batch if the job stopped before the batch was marked complete. Tables commit
    the batch ID atomically with its rows, so each batch is applied exactly once.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: Folder) -> None:
        self.folder = SharedPath(spark, folder)

    @abstractmethod
    def prepare(self, messages: DataFrame) -> DataFrame:
        """Transform the message stream into the input for `store`."""

    @abstractmethod
    def store(self, batch_df: DataFrame, progress: ProgressMarkers) -> None:
        """Update the job's tables with one micro-batch of prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(
        self, messages: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint if there is one.

        With a `trigger_interval` such as '10 minutes', the job keeps running. Without one, it
        processes all available data and stops.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(messages)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(
                lambda batch_df, batch_id: self.store(batch_df, {"stream": batch_id})
            )
            .option("checkpointLocation", str(self.folder / "progress"))
            .trigger(**trigger)
            .start()
        )
