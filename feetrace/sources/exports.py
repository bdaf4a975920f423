"""Ingest warehouse CSV exports into a table partitioned by country and day for reviews."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from feetrace.columns import COUNTRY
from feetrace.functions.messages import money_sum
from feetrace.sources.csv_format import READ_OPTIONS
from feetrace.sources.schemas import SCHEMAS
from feetrace.sources.tables import FAIL_ON_BAD_FILES, READ_FILES_OF_ANY_AGE
from feetrace.storage.paths import Folder, SharedPath

ACCEPTED = "accepted"

_MESSAGE_SCHEMA = SCHEMAS["billing_transactions"]
_RAW_RECORD_COLUMN = "raw_record"
_EXPORT_SCHEMA = StructType(
    [*_MESSAGE_SCHEMA, StructField(_RAW_RECORD_COLUMN, StringType())]
)
_PARTITION_COLUMNS = {
    "outcome": StringType(),
    "country": StringType(),
    "day": DateType(),
}
_LANDING_SCHEMA = StructType(
    [*_EXPORT_SCHEMA, *(StructField(*column) for column in _PARTITION_COLUMNS.items())]
)


def load_outcome() -> Column:
    """Return a record's first validation failure, or 'accepted' if it passes every check."""
    has_valid_country = F.coalesce(F.col(COUNTRY).rlike(r"\A[A-Z]{2}\z"), F.lit(False))
    return (
        F.when(F.col(_RAW_RECORD_COLUMN).isNotNull(), "malformed")
        .when(F.col("ts").isNull(), "no_time")
        .when(~has_valid_country, "no_country")
        .when(F.col("tariff").isNull(), "no_tariff")
        .when(F.col("msisdn").isNull() & F.col("tracking_id").isNull(), "no_subscriber")
        .otherwise(ACCEPTED)
    )


class ExportLanding:
    """Landing zone for warehouse export files.

    Accepted rows are stored under `rows/outcome=accepted/country=../day=..`, and quarantined rows
    under the other outcome partitions. A single write produces both, so every row lands in
    exactly one of them.
    """

    def __init__(self, spark: SparkSession, folder: Folder) -> None:
        self._spark = spark
        self._folder = SharedPath(spark, folder)

    def load(self, input_folder: Folder) -> None:
        """Incrementally load new files from `input_folder`, using at most one task per file.

        Spark's file stream source tracks processed files, and its file sink exposes only committed
        batches, so loads are idempotent and can be safely stopped and restarted.
        """
        records_df = (
            self._spark.readStream.schema(_EXPORT_SCHEMA)
            .options(**READ_OPTIONS, **FAIL_ON_BAD_FILES, **READ_FILES_OF_ANY_AGE)
            .options(enforceSchema=False, columnNameOfCorruptRecord=_RAW_RECORD_COLUMN)
            .csv(os.fspath(input_folder))
        )
        is_accepted = F.col("outcome") == ACCEPTED
        landing_df = records_df.withColumn("outcome", load_outcome()).withColumns(
            {
                "country": F.when(is_accepted, F.col(COUNTRY)),
                "day": F.when(is_accepted, F.col("ts").cast("date")),
            }
        )
        (
            landing_df.hint("rebalance", *_PARTITION_COLUMNS)
            .writeStream.format("parquet")
            .partitionBy(*_PARTITION_COLUMNS)
            .option("checkpointLocation", str(self._folder / "progress"))
            .trigger(availableNow=True)
            .start(str(self._folder / "rows"))
            .awaitTermination()
        )

    def accepted(self) -> DataFrame:
        """Return the valid messages. Filters on `country` and `day` enable partition pruning."""
        return (
            self._landed()
            .filter(F.col("outcome") == ACCEPTED)
            .drop("outcome", _RAW_RECORD_COLUMN)
        )

    def quarantined(self) -> DataFrame:
        """Return rejected records with their `outcome`, plus `raw_record` for malformed ones."""
        return (
            self._landed().filter(F.col("outcome") != ACCEPTED).drop("country", "day")
        )

    def control_totals(self) -> DataFrame:
        """Compute totals per outcome, country and day for reconciliation with the warehouse.

        `empty_keywords` detects empty strings read as null; `status_chars` detects truncation.
        """
        day = F.col("ts").cast("date").alias("day")
        return (
            self._landed()
            .groupBy("outcome", COUNTRY, day)
            .agg(
                F.count("*").alias("row_count"),
                money_sum(F.col("tariff")).alias("tariff_sum"),
                F.count_if(F.col("service_identifier2") == "").alias("empty_keywords"),
                F.sum(F.coalesce(F.length("dnstatus"), F.lit(0))).alias("status_chars"),
            )
        )

    def _landed(self) -> DataFrame:
        return self._spark.read.schema(_LANDING_SCHEMA).parquet(
            str(self._folder / "rows")
        )
