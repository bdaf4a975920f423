"""Backfill historical reports and compute restatements caused by late-arriving data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feetrace.columns import ATTEMPT_KEY, COUNTRY, SERVICE_KEY
from feetrace.functions.dates import midnight
from feetrace.operators.attempts import (
    fill_missing_identifiers,
    count_weekly_attempts_per_user,
)
from feetrace.operators.report import (
    build_attempt_histogram,
    join_service_members,
    build_unmuted_histograms,
)
from feetrace.operators.subscribers import explode_active_weeks
from feetrace.periods import weeks_between
from feetrace.plans.audit import Audit
from feetrace.settings import DEFAULTS, Policy, Settings
from feetrace.sources.tables import Source
from feetrace.storage.paths import Folder
from feetrace.storage.publishing import (
    new_staging_path,
    promote_staged_folder,
    write_partitioned,
)
from feetrace.storage.scratch import resolve_output_folder


def run_backfill(
    spark: SparkSession,
    first_week: date,
    last_week: date,
    source: Source,
    output: Folder | None,
    policy: Policy = DEFAULTS.policy,
) -> DataFrame:
    """Backfill the report for a range of weeks in one pass, into `history/week=../country=..`.

    Each week's partition is overwritten, even if it is now empty; other partitions are unchanged.
    Uses the current statuses, schedules and rules. Returns the rows written for the range.
    """
    weeks = weeks_between(first_week, last_week)
    audit = Audit(spark, source, Settings(weeks[-1].end, len(weeks), policy))
    group_cols = ["week_start"]

    subscribers = explode_active_weeks(audit.scheduled_spans, weeks)
    period = audit.settings.history
    attempts = count_weekly_attempts_per_user(audit.messages(period), period)
    histogram = build_attempt_histogram(subscribers, attempts, policy, group_cols)
    report = build_unmuted_histograms(histogram, audit.rules, group_cols).select(
        *group_cols,
        *SERVICE_KEY,
        F.explode("users_by_attempts").alias("attempts", "users"),
        "active_users",
    )

    root = resolve_output_folder(spark, output) / "history"
    staging_path = new_staging_path(root)
    write_partitioned(report, staging_path, week="week_start", country=COUNTRY)
    partition_paths = []
    for partition in (f"week={week.start}" for week in weeks):
        (staging_path / partition).make_folder()
        partition_paths.append(
            str(promote_staged_folder(staging_path / partition, root, partition))
        )
    return spark.read.schema(report.schema).parquet(
        *partition_paths, recursiveFileLookup=True
    )


def weekly_review_backfill(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: Folder | None = None,
) -> DataFrame:
    """Backfill and return the report for the whole history window, omitting empty buckets."""
    first_week = settings.weeks[0].start
    last_week = settings.week.start
    return run_backfill(spark, first_week, last_week, source, output, settings.policy)


def late_rows_restatement(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the report cells changed by late-arriving rows loaded after the week ended.

    Both versions of the report are computed from a single scan of the warehouse.
    """
    audit = Audit(spark, source, settings)
    versions = ["users_first", "users_final"]
    is_on_time = F.col("loaded_at") < midnight(audit.week.end)
    attempts = (
        fill_missing_identifiers(audit.attempts)
        .groupBy(*ATTEMPT_KEY)
        .agg(
            F.count_if(is_on_time).alias("users_first"),
            F.count("*").alias("users_final"),
        )
        .unpivot(list(ATTEMPT_KEY), versions, "version", "total_transactions")
        .filter(F.col("total_transactions") > 0)
    )
    subscribers = audit.scheduled.withColumn("version", F.explode(F.lit(versions)))
    user_counts = (
        F.when(F.col("version") == name, F.col("users")).otherwise(0)
        for name in versions
    )
    changed = (
        build_attempt_histogram(subscribers, attempts, audit.policy, by=["version"])
        .groupBy(*SERVICE_KEY, "attempts")
        .agg(
            *(
                F.sum(count).alias(name)
                for name, count in zip(versions, user_counts, strict=True)
            )
        )
        .withColumn("change", F.col("users_final") - F.col("users_first"))
        .filter(F.col("change") != 0)
    )
    return join_service_members(audit.catalog, changed).select(*changed.columns)
