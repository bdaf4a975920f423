"""Registry of the queries and streaming jobs available in the CLI, keyed by name."""

from feetrace.analysis import (
    charges,
    cohorts,
    configuration,
    coverage,
    expectations,
    histories,
    identities,
    lifecycle,
    linkage,
    refunds,
    retries,
    traffic,
    triage,
    unbilled,
    validation,
)
from feetrace.incremental import cases
from feetrace.models import attribution, forecast, patterns, risks, suggestions
from feetrace.plans import drilldown, extracts, history, stages, weekly
from feetrace.sketches import frequencies, reach, screening
from feetrace.streaming.alerts import FailureStreaks, OverbillingAlerts
from feetrace.streaming.connections import DeliveryMonitor, GatewaySilences
from feetrace.streaming.coverage import LiveCoverage
from feetrace.streaming.ingest import DistinctMessages, LiveAttemptCounts

QUERIES = {
    query.__name__: query
    for query in (
        weekly.weekly_review,
        weekly.weekly_review_wide,
        weekly.weekly_review_csv,
        weekly.review_sheet_publish,
        weekly.review_workbook,
        history.weekly_review_backfill,
        history.late_rows_restatement,
        drilldown.drill_down_pasted_lines,
        drilldown.drill_down_selector,
        extracts.platform_a_extract,
        extracts.platform_b_extract,
        extracts.schedule_extract,
        extracts.attempts_per_user,
        extracts.parameterized_extract,
        stages.active_subscribers,
        stages.current_schedules,
        stages.scheduled_subscribers,
        stages.active_per_service,
        stages.rule_candidates,
        stages.service_catalog,
        stages.linked_attempts,
        stages.attempt_histogram,
        stages.attempts_per_subscriber,
        stages.weekly_subscriber_attempts,
        stages.subscription_spans,
        stages.platform_reconciliation,
        coverage.billing_coverage,
        coverage.report_per_subscriber,
        coverage.top_unbilled_services,
        coverage.coverage_rollup,
        coverage.coverage_week_over_week,
        coverage.unbilled_segments,
        expectations.expectation_breaches,
        expectations.frequency_disagreements,
        expectations.missed_revenue,
        expectations.schedule_day_adherence,
        expectations.tariff_mismatches,
        unbilled.unbilled_subscribers,
        unbilled.unbilled_audit_sample,
        unbilled.unbilled_near_matches,
        triage.unbilled_root_causes,
        triage.recoverable_revenue,
        cases.unbilled_case_merge,
        configuration.review_blind_spots,
        configuration.rule_usage_audit,
        configuration.schedule_gaps,
        validation.subscription_validation,
        linkage.orphan_attempts,
        linkage.shared_attempt_credit,
        linkage.rerouted_attempts,
        linkage.link_policy_comparison,
        identities.duplicate_subscriptions,
        identities.subscriber_identity_clusters,
        charges.double_charges,
        charges.billed_after_cancellation,
        refunds.refund_reconciliation,
        retries.retry_chains,
        lifecycle.daily_active_base,
        lifecycle.time_to_first_attempt,
        cohorts.cohort_retention_revenue,
        histories.subscription_active_periods,
        histories.review_membership_audit,
        histories.schedule_change_impact,
        traffic.delivery_by_connection,
        traffic.volume_drops,
        traffic.review_calendar,
        reach.approx_attempted_phones,
        reach.approx_dropped_phones,
        frequencies.approx_attempt_quantiles,
        frequencies.approx_heavy_phones,
        screening.approx_unbilled_screen,
        attribution.failure_attribution,
        risks.unbilled_risk_model,
        risks.delivery_model,
        risks.cancellation_model,
        forecast.volume_forecast,
        patterns.service_pattern_clusters,
        patterns.service_anomaly_ranking,
        suggestions.rule_sheet_suggestions,
    )
}

STREAMS = {
    "messages": DistinctMessages,
    "attempts": LiveAttemptCounts,
    "coverage": LiveCoverage,
    "delivery": DeliveryMonitor,
    "silences": GatewaySilences,
    "overbilling": OverbillingAlerts,
    "streaks": FailureStreaks,
}
