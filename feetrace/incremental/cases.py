"""Follow-up cases: one per streak of consecutive weeks in which a subscriber was not billed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feetrace.columns import SUBSCRIPTION_KEY
from feetrace.functions.dates import date_literal
from feetrace.periods import WEEK
from feetrace.plans.audit import Audit
from feetrace.settings import DEFAULTS, Settings
from feetrace.sources.tables import Source
from feetrace.storage.paths import Folder, SharedPath, folder_name
from feetrace.storage.scratch import resolve_output_folder
from feetrace.storage.tables import StoredTable

OPEN = "open"

_HIGH_WATER_MARK_KEY = "week"


class UnbilledCases:
    """Table of unbilled cases. A case is either 'open' or closed as 'billed' or 'left' (churned).

    Closed cases are partitioned by their last week and never reread by a merge, so merge cost
    does not grow with the table's history.
    """

    def __init__(self, spark: SparkSession, folder: Folder) -> None:
        last_week = F.col("last_week").cast("string")
        partition_key = F.when(F.col("state") == OPEN, OPEN).otherwise(last_week)
        self._table = StoredTable(SharedPath(spark, folder), partition_key)

    def merge(self, totals_df: DataFrame, week_start: date) -> None:
        """Open, extend and close cases using one week's attempt totals per active subscription.

        Already merged weeks are ignored. A gap in the sequence of weeks raises a ValueError.
        """
        high_water_mark = self._table.marks.get(_HIGH_WATER_MARK_KEY)
        expected_week = (
            week_start
            if high_water_mark is None
            else date.fromordinal(high_water_mark) + WEEK
        )
        if week_start < expected_week:
            return
        if week_start > expected_week:
            raise ValueError(
                f"the week of {expected_week} must be merged before that of {week_start}"
            )

        current_week = date_literal(week_start)
        attempts = F.col("total_transactions")
        opened_week = F.col("opened_week")
        df = totals_df.select(*SUBSCRIPTION_KEY, attempts)
        if high_water_mark is None:
            df = df.withColumn("opened_week", F.lit(None).cast("date"))
        else:
            open_cases_df = self._table.read([OPEN]).select(
                *SUBSCRIPTION_KEY, opened_week
            )
            df = df.join(open_cases_df, list(SUBSCRIPTION_KEY), "full")

        first_week = F.coalesce(opened_week, current_week)
        last_week = F.when(attempts == 0, current_week).otherwise(
            F.date_sub(current_week, 7)
        )
        state = (
            F.when(attempts == 0, OPEN).when(attempts > 0, "billed").otherwise("left")
        )
        cases_df = df.filter((attempts == 0) | opened_week.isNotNull()).select(
            *SUBSCRIPTION_KEY,
            first_week.alias("opened_week"),
            last_week.alias("last_week"),
            (F.datediff(last_week, first_week) / 7 + 1).cast("int").alias("weeks"),
            state.alias("state"),
        )
        self._table.overwrite(
            cases_df, [OPEN], {_HIGH_WATER_MARK_KEY: week_start.toordinal()}
        )

    def read(self) -> DataFrame:
        """Return all cases, open and closed."""
        return self._table.read()


def unbilled_case_merge(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: Folder | None = None,
) -> DataFrame:
    """Backfill the `cases` table through the review week, merging one week at a time."""
    history_df = Audit(spark, source, settings).weekly_totals
    staging_table = StoredTable(resolve_output_folder(spark), F.col("week_start"))
    staging_table.overwrite(
        history_df.select("week_start", *SUBSCRIPTION_KEY, "total_transactions")
    )

    cases = UnbilledCases(spark, resolve_output_folder(spark, output) / "cases")
    for week in settings.weeks:
        cases.merge(staging_table.read([folder_name(week.start)]), week.start)
    return cases.read()
