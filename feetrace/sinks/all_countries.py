"""Publish the report for all countries as one Parquet table per week, partitioned by country.

Both publish functions write to `root/<period>`, fully overwrite any existing output for that
period, and return the published rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from feetrace.columns import COUNTRY, SERVICE_KEY
from feetrace.operators.report import to_long_report, to_review_table
from feetrace.periods import Period
from feetrace.storage.paths import SharedPath
from feetrace.storage.publishing import publish


def publish_report(report: DataFrame, root: SharedPath, period: Period) -> DataFrame:
    """Publish the report in long format for querying, with one row per service and bucket."""
    return publish(to_long_report(report), root, period.label, country=COUNTRY)


def publish_review_sheet(
    report: DataFrame, root: SharedPath, period: Period
) -> DataFrame:
    """Publish the report in the analysts' layout.

    The files use display names for columns; the returned DataFrame keeps the original names.
    """
    table = to_review_table(report)
    renamed = table.toDF(*map(heading, table.columns))
    return publish(renamed, root, period.label, country=COUNTRY).toDF(*table.columns)


def heading(column: str) -> str:
    """Return a column's display name. Service columns are unchanged, as analysts filter by them."""
    # DNs are delivery notifications.
    display_name = column.capitalize().replace("_", " ").replace(" dns", " DNs")
    return column if column in SERVICE_KEY else display_name
