"""Track the latest delivery status of each billing message across warehouse reloads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feetrace.functions.dates import midnight
from feetrace.storage.paths import Folder, SharedPath
from feetrace.storage.tables import MergedTable

# Each range of 2**26 consecutive ids maps to one partition, so a batch of recent messages touches
# few partitions. Ranges are assigned modulo _MAX_PARTITIONS to cap the count for sparse ids.
_RUN_BITS = 26
_MAX_PARTITIONS = 1024


class DeliveryStatuses:
    """One row per `trx_id`, with its latest status, first and last load times, and load count."""

    def __init__(self, spark: SparkSession, folder: Folder) -> None:
        partition_key = F.pmod(
            F.shiftright("trx_id", _RUN_BITS), F.lit(_MAX_PARTITIONS)
        )
        self._table = MergedTable(
            SharedPath(spark, folder), partition_key, _keep_latest
        )

    def merge(self, messages_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch. Load time sets precedence, so batches may arrive out of order."""
        loads = messages_df.select(
            "trx_id",
            "dnstatus",
            F.col("loaded_at").alias("first_loaded_at"),
            F.col("loaded_at").alias("last_loaded_at"),
            F.lit(1).alias("loads"),
        )
        self._table.merge(_keep_latest(loads), {f"batch {batch_id}": 1})

    def read(self) -> DataFrame:
        """Return the latest statuses across all merged batches."""
        return self._table.read()


def _keep_latest(loads: DataFrame) -> DataFrame:
    """Keep the last loaded status per `trx_id`, breaking ties by status ascending, nulls last."""
    sort_key = F.struct(
        (midnight(date(1970, 1, 1)) - F.col("last_loaded_at")).alias("age"),
        F.isnull("dnstatus").alias("missing"),
        "dnstatus",
    )
    return loads.groupBy("trx_id").agg(
        F.min(sort_key)["dnstatus"].alias("dnstatus"),
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("last_loaded_at").alias("last_loaded_at"),
        F.sum("loads").alias("loads"),
    )
