"""Drill down from a report row to its underlying subscribers.

Subscribers are filtered before the join to attempts, and only their countries' attempts are
counted. Muted services can also be queried. Set `review` to the output folder of a weekly run to
read that run's saved extracts, so that results are consistent with the published report.
"""

from __future__ import annotations

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feetrace.columns import COUNTRY
from feetrace.operators.drilldown import drill_down, drill_down_batch, parse_selectors
from feetrace.operators.linking import link_attempts
from feetrace.operators.subscribers import filter_countries
from feetrace.plans.audit import Audit
from feetrace.plans.extracts import open_extract_store
from feetrace.settings import DEFAULTS, Settings
from feetrace.sources.tables import Source
from feetrace.storage.paths import Folder
from feetrace.storage.publishing import publish
from feetrace.storage.scratch import resolve_output_folder

# A partial report row. `active_users` is not a service column, so it is ignored.
EXAMPLE_SELECTOR = MappingProxyType(
    {"platform": "a_main", "frequency": 3, "active_users": 5}
)


def drill_down_selector(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    country: str = "MY",
    selector: Mapping[str, object] = EXAMPLE_SELECTOR,
    review: Folder | None = None,
) -> DataFrame:
    """Return the subscribers in `country` that match `selector`, with their attempt counts.

    `selector` may specify any subset of the service columns.
    """
    audit = _open_audit(spark, source, settings, review)
    matched = drill_down(audit.scheduled, country, selector)
    return link_attempts(
        matched, filter_countries(audit.attempt_groups, [country]), audit.policy
    )


def drill_down_pasted_lines(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: Folder | None = None,
    review: Folder | None = None,
) -> DataFrame:
    """Return the subscribers that match each line of `pasted_lines`, with their attempt counts.

    Malformed lines do not fail the batch. They are written to `rejected_lines/<week>` with the
    rejection reason.
    """
    audit = _open_audit(spark, source, settings, review)
    selectors = parse_selectors(audit.tables["pasted_lines"])
    rejected = selectors.filter(F.col("problem").isNotNull()).drop("fields")
    publish(
        rejected,
        resolve_output_folder(spark, output) / "rejected_lines",
        audit.week.label,
    )

    attempts = filter_countries(audit.attempt_groups, selectors.select(COUNTRY))
    return link_attempts(
        drill_down_batch(audit.scheduled, selectors), attempts, audit.policy
    )


def _open_audit(
    spark: SparkSession, source: Source, settings: Settings, review: Folder | None
) -> Audit:
    audit = Audit(spark, source, settings)
    return (
        audit
        if review is None
        else audit.on_saved_extracts(open_extract_store(spark, review))
    )
