"""Suggest rules for services whose rule sheet entries are missing or outdated.

Rules cannot match on platform or frequency, so the grain is the route: a country plus the four
rule keys. Thresholds are learned from billed subscribers only, since unbilled subscribers are the
anomaly the audit needs to detect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feetrace.columns import (
    COUNTRY,
    MAX_EXPECTED_TRANSACTIONS,
    MIN_EXPECTED_TRANSACTIONS,
    ROUTE_KEY,
    RULE_KEY,
    WILDCARD,
)
from feetrace.functions.arrays import array_sum
from feetrace.functions.cells import parse_bound
from feetrace.functions.dates import date_literal
from feetrace.operators.report import drop_rows_without_service
from feetrace.operators.rules import (
    PATTERN,
    attach_rules,
    rule_payload_field,
    explode_matching_patterns,
)
from feetrace.plans.audit import Audit
from feetrace.settings import DEFAULTS, Settings
from feetrace.sources.tables import Source
from feetrace.storage.scratch import materialize

_PATTERN_KEY = [COUNTRY, *PATTERN.values()]

_USUAL_RANGE_QUANTILES = (0.05, 0.95)  # quantiles of weekly attempts used as thresholds
_MIN_SAMPLE_SIZE = 10  # billed subscriber-weeks required to suggest a rule for a route
_MIN_SHARE_IN_RANGE = (
    0.8  # a rule is outdated if a smaller share of subscriber-weeks is in range
)
_MAX_SLACK = 2  # maximum difference in either threshold, in attempts, among routes sharing a rule


def rule_sheet_suggestions(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Suggest a small set of rule sheet rows, with thresholds learned from prior weeks.

    Similar routes share a wildcard rule, and outliers get a more specific override. Suggestions
    never override a route that is muted or already has a suitable rule. `replaces_rule` identifies
    the existing row with the same keys, which must be edited because it would win the tie-break.
    `share_within` validates the thresholds on the audit week's billed subscribers, which are held
    out from training. `place` ranks each country's suggestions by sample size.
    """
    routes = materialize(_assess_routes(Audit(spark, source, settings)))
    overrides_current = F.col("score") >= F.greatest("current_score", F.lit(1))
    overrides = explode_matching_patterns(routes).filter(overrides_current)
    candidates = materialize(_build_candidate_rules(overrides))

    # For each route, select the compatible rule that covers the most routes. Assign each route its
    # most specific selected rule, and drop rules with no assignments. Routes assigned an
    # incompatible rule retry with a more specific one. An exact-match rule is always compatible.
    eligible = candidates.filter("suits")
    selected_patterns = candidates.select(_PATTERN_KEY).limit(0)
    while True:
        preferred_patterns = _select_first_per_route(
            eligible, F.desc("helps"), F.desc("score")
        ).select(_PATTERN_KEY)
        selected_patterns = materialize(
            selected_patterns.union(preferred_patterns).distinct()
        )
        assignments = materialize(
            _select_first_per_route(
                candidates.join(selected_patterns, _PATTERN_KEY), F.desc("score")
            )
        )
        mismatched_routes = assignments.filter("NOT suits").select(
            *ROUTE_KEY, F.col("score").alias("to_beat")
        )
        if mismatched_routes.isEmpty():
            break
        eligible = candidates.join(mismatched_routes, list(ROUTE_KEY)).filter(
            "suits AND score > to_beat"
        )

    rank_window = Window.partitionBy(COUNTRY).orderBy(
        F.desc("subscriber_weeks"), *RULE_KEY
    )
    has_same_keys = F.col("score") == F.col("current_score")
    users_in_range = _count_users_in_range("now", F.col("minimum"), F.col("maximum"))
    return (
        assignments.groupBy(
            COUNTRY,
            *(
                F.col(pattern_column).alias(key)
                for key, pattern_column in PATTERN.items()
            ),
        )
        .agg(
            F.min("minimum").alias(MIN_EXPECTED_TRANSACTIONS),
            F.max("maximum").alias(MAX_EXPECTED_TRANSACTIONS),
            F.max("need").alias("reason"),
            F.min(F.when(has_same_keys, F.col("rule_order"))).alias("replaces_rule"),
            F.count("*").alias("routes"),
            F.sum("evidence").alias("subscriber_weeks"),
            F.try_divide(
                F.sum(users_in_range), F.sum(array_sum("histogram.now"))
            ).alias("share_within"),
        )
        .withColumn("place", F.row_number().over(rank_window))
    )


def _assess_routes(audit: Audit) -> DataFrame:
    """Return each route's baseline range, current rule and reason for a new rule (`need`), if any."""
    total = F.col("total_transactions")
    is_audit_week = F.col("week_start") == date_literal(audit.week.start)
    baseline_range = F.percentile(total, list(_USUAL_RANGE_QUANTILES), F.col("before"))
    routes = (
        drop_rows_without_service(audit.weekly_totals)
        .groupBy(*ROUTE_KEY, total)
        .agg(
            F.count_if(~is_audit_week & (total > 0)).alias("before"),
            F.count_if(is_audit_week & (total > 0)).alias("now"),
        )
        .groupBy(*ROUTE_KEY)
        .agg(
            F.collect_list(F.struct(total, "before", "now")).alias("histogram"),
            F.sum("before").alias("evidence"),
            F.floor(baseline_range[0]).alias("low"),
            F.ceil(baseline_range[1]).alias("high"),
        )
    )
    minimum, maximum = (
        parse_bound(rule_payload_field(name))
        for name in (MIN_EXPECTED_TRANSACTIONS, MAX_EXPECTED_TRANSACTIONS)
    )
    is_unbounded = minimum.isNull() & maximum.isNull() & ~F.col("muted")
    is_outdated = _count_users_in_range(
        "before", minimum, maximum
    ) < _MIN_SHARE_IN_RANGE * F.col("evidence")
    reason = F.when(is_unbounded, "missing").when(is_outdated, "outdated")
    # The rule sheet treats empty keys as wildcards, so a route with one cannot be matched exactly.
    has_exact_keys = ~F.arrays_overlap(F.array(*RULE_KEY), F.lit(["", WILDCARD]))
    return (
        attach_rules(routes, audit.rules, ROUTE_KEY)
        .withColumnRenamed("score", "current_score")
        .withColumn(
            "need",
            F.when(has_exact_keys & (F.col("evidence") >= _MIN_SAMPLE_SIZE), reason),
        )
        .withColumn("protected", F.col("need").isNull() & ~is_unbounded)
        .drop("payload")
    )


def _build_candidate_rules(overrides: DataFrame) -> DataFrame:
    """Pair each route that needs a rule with its patterns that override no protected route.

    A pattern takes its `minimum` and `maximum` from its largest set of routes whose thresholds are
    within `_MAX_SLACK` of each other. `helps` is the size of that set, and `suits` indicates
    whether the row's route belongs to it.
    """
    candidates = overrides.filter(F.col("need").isNotNull()).join(
        overrides.filter("protected").select(_PATTERN_KEY), _PATTERN_KEY, "left_anti"
    )
    low, high = F.col("low"), F.col("high")
    sort_key = F.struct("helps", "backing", "minimum", "maximum", "floor", "ceiling")
    best_ranges = (
        candidates.withColumn("floor", F.explode(F.sequence(low - _MAX_SLACK, low)))
        .withColumn("ceiling", F.explode(F.sequence(high, high + _MAX_SLACK)))
        .groupBy(*_PATTERN_KEY, "floor", "ceiling")
        .agg(
            F.count("*").alias("helps"),
            F.sum("evidence").alias("backing"),
            F.min(low).alias("minimum"),
            F.max(high).alias("maximum"),
        )
        .groupBy(_PATTERN_KEY)
        .agg(F.max(sort_key).alias("best"))
        .select(*_PATTERN_KEY, "best.*")
    )
    margins = (low - F.col("floor"), F.col("ceiling") - high)
    is_compatible = (F.least(*margins) >= 0) & (F.greatest(*margins) <= _MAX_SLACK)
    return candidates.join(best_ranges, _PATTERN_KEY).withColumn("suits", is_compatible)


def _select_first_per_route(candidates: DataFrame, *order_by: Column) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*ROUTE_KEY).orderBy(*order_by))
    return candidates.withColumn("place", row_number).filter(F.col("place") == 1)


def _count_users_in_range(count_field: str, minimum: Column, maximum: Column) -> Column:
    """Count a route's billed subscribers within the bounds. `count_field` is 'before' or 'now'."""

    def count_if_in_range(bucket: Column) -> Column:
        total = bucket["total_transactions"]
        return F.when((total < minimum) | (total > maximum), 0).otherwise(
            bucket[count_field]
        )

    return array_sum(F.transform("histogram", count_if_in_range))
