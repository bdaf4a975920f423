"""The weekly job: snapshot the extracts, run the audit and publish the report.

Output folder layout for each week:

    extracts/<name>/<week>/      source extracts, partitioned by country
    csv/<week>/<country>.csv     the report in wide format, one column per bucket
    sheet/<week>/country=../     the report in the analysts' layout
    report/<week>/country=../    the report in long format, one row per bucket
    reconciliation/<week>/       the control totals
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feetrace.columns import COUNTRY
from feetrace.operators.reconciliation import reconcile_platforms
from feetrace.operators.report import pivot_histogram, sort_services, to_wide_report
from feetrace.periods import Period
from feetrace.plans.audit import Audit
from feetrace.plans.extracts import EXTRACTS, open_extract_store
from feetrace.session import run_concurrently
from feetrace.settings import DEFAULTS, Policy, Settings
from feetrace.sinks.all_countries import publish_report, publish_review_sheet
from feetrace.sinks.country_files import (
    read_report_csv,
    write_report_csv,
    write_workbook,
)
from feetrace.sources.tables import Source
from feetrace.storage.paths import Folder, SharedPath
from feetrace.storage.publishing import publish
from feetrace.storage.scratch import resolve_output_folder, materialize


@dataclass(frozen=True)
class WeeklyReview:
    """The published outputs of a weekly run.

    `reused_countries` lists the countries whose extracts were all saved before the run started.
    """

    week: Period
    report: DataFrame
    sheet: DataFrame
    reconciliation: DataFrame
    csv_folder: SharedPath
    reused_countries: list[str]


def run_weekly_review(
    spark: SparkSession,
    run_date: date,
    source: Source,
    output: Folder | None,
    policy: Policy = DEFAULTS.policy,
    refresh: bool = False,
) -> WeeklyReview:
    """Review the last complete week before `run_date` and publish the results to `output`.

    Extracts saved there by an earlier run are reused, so restarting an interrupted run resumes
    it, and a rerun after a change to the rule sheet reads no other source.
    `refresh` rebuilds all extracts to pick up late-arriving warehouse rows.
    """
    source_audit = Audit(spark, source, Settings(run_date, policy=policy))
    week = source_audit.week
    root = resolve_output_folder(spark, output)
    store = open_extract_store(spark, root)
    reused_countries = (
        [] if refresh else store.finished(EXTRACTS, week, source_audit.countries)
    )

    audit = source_audit.on_saved_extracts(store, refresh)
    histogram = materialize(audit.histogram)
    report = pivot_histogram(histogram, audit.rules)
    matched_counts = histogram.withColumn(
        "total_transactions", F.col("attempts") * F.col("users")
    )
    control_totals = reconcile_platforms(matched_counts, audit.attempt_groups)

    write_jobs = {
        "report": partial(publish_report, report, root / "report", week),
        "sheet": partial(publish_review_sheet, report, root / "sheet", week),
        "reconciliation": partial(
            publish, control_totals, root / "reconciliation", week.label
        ),
        "csv_folder": partial(write_report_csv, report, root / "csv", week),
    }
    results = dict(
        zip(write_jobs, run_concurrently(spark, write_jobs.values()), strict=True)
    )
    return WeeklyReview(week, reused_countries=reused_countries, **results)


def weekly_review(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: Folder | None = None,
) -> DataFrame:
    """Run the full weekly job and return its report: user counts by service and number of attempts.

    A subscription is counted once per attempt group, so the sum of a service's `users` can exceed
    its `active_users`.
    """
    return run_weekly_review(
        spark, settings.run_date, source, output, settings.policy
    ).report


def weekly_review_wide(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the sorted, wide-format report for all countries without publishing it."""
    return sort_services(to_wide_report(_build_report(spark, source, settings)))


def weekly_review_csv(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: Folder | None = None,
) -> DataFrame:
    """Write only the per-country CSV files and return their records."""
    report = _build_report(spark, source, settings)
    folder = write_report_csv(
        report, resolve_output_folder(spark, output) / "csv", settings.week
    )
    return read_report_csv(folder)


def review_sheet_publish(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: Folder | None = None,
) -> DataFrame:
    """Publish only the analysts' sheet for all countries and return the published rows."""
    report = _build_report(spark, source, settings)
    return publish_review_sheet(
        report, resolve_output_folder(spark, output) / "sheet", settings.week
    )


def review_workbook(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: Folder | None = None,
) -> DataFrame:
    """Write the analysts' workbook, one CSV sheet per country, and return the sheets' rows."""
    report = _build_report(spark, source, settings)
    folder = write_workbook(
        report, resolve_output_folder(spark, output) / "workbook", settings.week
    )
    return read_report_csv(folder).select(
        COUNTRY, (F.col("record_no") + 1).alias("row_no"), "cells"
    )


def _build_report(spark: SparkSession, source: Source, settings: Settings) -> DataFrame:
    audit = Audit(spark, source, settings)
    return pivot_histogram(audit.histogram, audit.rules)
