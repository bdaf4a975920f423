"""Find mobile service subscribers who should have been billed but were not.

Every query takes a Spark session and a table source, and returns a DataFrame:

    from feetrace import Settings
    from feetrace.analysis.coverage import billing_coverage

    billing_coverage(spark, "s3a://bucket/tables", Settings(run_date=date(2024, 1, 17)))

`feetrace.plans.weekly.run_weekly_review` is the entry point for the weekly job.
"""

from feetrace.periods import Period, review_week
from feetrace.settings import PhoneMatch, Policy, Settings
from feetrace.sources.tables import Tables, open_tables

__all__ = [
    "Period",
    "PhoneMatch",
    "Policy",
    "Settings",
    "Tables",
    "open_tables",
    "review_week",
]
