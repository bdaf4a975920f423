"""Write the report as one CSV file per country, with country-specific bucket columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feetrace.columns import COUNTRY, SERVICE_FIELDS
from feetrace.functions.arrays import array_sum
from feetrace.periods import Period
from feetrace.session import collect_bounded
from feetrace.sinks.all_countries import heading
from feetrace.sources.csv_format import READ_OPTIONS
from feetrace.storage.paths import SharedPath, folder_name, folder_name_expr
from feetrace.storage.publishing import (
    new_staging_path,
    resolve_published_path,
    promote_staged_folder,
)

BUCKETS_TITLE = "# of users with a given number of transactions this week"

_INDEX_FILE = "_index.json"


def write_report_csv(report: DataFrame, root: SharedPath, period: Period) -> SharedPath:
    """Write `root/<period>/<country>.csv`, replacing any existing files for the period."""
    column_names = [
        *SERVICE_FIELDS,
        "active_users",
        *report.schema["payload"].dataType.names,
    ]
    values = F.array(*_texts(*SERVICE_FIELDS, "active_users"), "payload.*")
    header = _concat_cells(F.lit(column_names), F.col("buckets"))
    return _write_country_files(
        report, [header], _concat_cells(values, F.col("bucket_users")), root, period
    )


def write_workbook(report: DataFrame, root: SharedPath, period: Period) -> SharedPath:
    """Write the report CSVs in the analysts' layout: readable headers and a separate bucket 0."""
    display_fields = [name for name in SERVICE_FIELDS if name != "frequency"]
    buckets, users = (
        F.slice(name, 2, F.size(name)) for name in ("buckets", "bucket_users")
    )
    metrics = {
        "active_users": F.col("active_users"),
        "users_without_transactions": F.col("bucket_users")[0],
        "users_with_transactions": array_sum(users),
    }
    column_names = [*display_fields, *report.schema["payload"].dataType.names, *metrics]
    header = _concat_cells(F.lit(list(map(heading, column_names))), buckets)
    title = F.transform(
        header, lambda _, i: F.when(i == len(column_names), BUCKETS_TITLE).otherwise("")
    )
    values = F.array(
        *display_fields,
        "payload.*",
        *(metric.cast("string") for metric in metrics.values()),
    )
    return _write_country_files(
        report, [title, header], _concat_cells(values, users), root, period
    )


def _write_country_files(
    report: DataFrame,
    headers: list[Column],
    cells: Column,
    root: SharedPath,
    period: Period,
) -> SharedPath:
    """Write one file per country: its `headers`, followed by one row of `cells` per service.

    Spark's CSV writer requires the same schema for every file, so records are serialized as text
    to write all countries in one job. Files have one row per service, not per subscriber.
    """
    staging_path = new_staging_path(root)
    countries_df = report.select(COUNTRY, "buckets").distinct()
    headers_df = countries_df.select(
        COUNTRY,
        F.posexplode(F.array(*map(_to_csv_record, headers))).alias("top", "line"),
    )
    # Header rows have null service columns, so they sort first.
    (
        report.select(COUNTRY, *SERVICE_FIELDS, _to_csv_record(cells).alias("line"))
        .unionByName(headers_df, allowMissingColumns=True)
        .withColumn("file", folder_name_expr(F.col(COUNTRY)))
        .repartition("file")
        .sortWithinPartitions("file", *SERVICE_FIELDS, "top")
        .select("file", "line")
        .write.partitionBy("file")
        .option("maxRecordsPerFile", 0)
        .text(str(staging_path / "lines"), compression="none")
    )

    index = {}
    column_counts_df = countries_df.select(COUNTRY, F.size(headers[0]))
    for country, num_columns in collect_bounded(
        column_counts_df, "countries in the report"
    ):
        stem = folder_name(country)
        partition_path = staging_path / "lines" / f"file={stem}"
        (part_file,) = partition_path.children()
        (partition_path / part_file).move_to(staging_path / "files" / f"{stem}.csv")
        index[f"{stem}.csv"] = {COUNTRY: country, "columns": num_columns}
    (staging_path / "files" / _INDEX_FILE).write_json(index)
    return promote_staged_folder(staging_path / "files", root, period.label)


def read_report_csv(folder: SharedPath) -> DataFrame:
    """Read a period's records as `cells` arrays, numbered per country; the header is record 0."""
    folder = resolve_published_path(folder)
    index = (folder / _INDEX_FILE).read_json()
    max_columns = max((entry["columns"] for entry in index.values()), default=1)
    records_df = (
        folder.spark.read.schema(
            ", ".join(f"cell_{i} string" for i in range(max_columns))
        )
        .options(**READ_OPTIONS)
        .csv(
            [str(folder / name) for name in index],
            header=False,
            lineSep="\n",
            maxColumns=max_columns,
        )
    )

    def lookup_index_field(field: str, data_type: str) -> Column:
        values = F.lit([entry[field] for entry in index.values()]).cast(
            f"array<{data_type}>"
        )
        file_names = F.lit(list(index)).cast("array<string>")
        return F.map_from_arrays(file_names, values)[F.col("_metadata.file_name")]

    file_order_window = Window.partitionBy(COUNTRY).orderBy("read_as")
    return records_df.select(
        lookup_index_field(COUNTRY, "string").alias(COUNTRY),
        F.monotonically_increasing_id().alias("read_as"),
        F.slice(F.array("*"), 1, lookup_index_field("columns", "int")).alias("cells"),
    ).select(
        COUNTRY,
        (F.row_number().over(file_order_window) - 1).cast("long").alias("record_no"),
        "cells",
    )


def _texts(*names: str) -> list[Column]:
    return [F.col(name).cast("string") for name in names]


def _concat_cells(string_cells: Column, numeric_cells: Column) -> Column:
    return F.concat(string_cells, numeric_cells.cast("array<string>"))


def _to_csv_record(cells: Column) -> Column:
    """Serialize an array of cells as one CSV record."""

    def quote_if_needed(cell: Column) -> Column:
        escaped = F.concat(
            F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(cell.rlike(r'[",\r\n]|\A\z|\A\s|\s\z'), escaped).otherwise(cell)

    return F.array_join(F.transform(cells, quote_if_needed), ",")
