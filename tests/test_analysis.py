"""Tests for the follow-up analyses against hand-calculated results."""

from collections import Counter
from datetime import timedelta
from decimal import Decimal

from feetrace.analysis.charges import billed_after_cancellation, double_charges
from feetrace.analysis.expectations import expectation_breaches, missed_revenue
from feetrace.analysis.identities import subscriber_identity_clusters
from feetrace.analysis.lifecycle import time_to_first_attempt
from feetrace.analysis.linkage import rerouted_attempts
from feetrace.analysis.retries import retry_chains
from feetrace.analysis.traffic import volume_drops
from feetrace.analysis.triage import recoverable_revenue, unbilled_root_causes
from feetrace.analysis.unbilled import unbilled_audit_sample, unbilled_subscribers
from feetrace.columns import MASKED_PHONE, SERVICE_KEY
from feetrace.definitions import build_query
from feetrace.sources.tables import open_tables
from tests.compare import to_multiset, fetch_sql_rows, values
from tests.tables import (
    DAY,
    HOUR,
    MONDAY,
    SECOND,
    WEEK,
    make_account,
    make_message,
    messages,
    make_rule,
    make_schedule,
    make_subscription,
)

MICROSECOND = timedelta(microseconds=1)


def make_ended_subscription(subscription_id, start, end, **columns):
    timestamps = {"create_date_time": start, "update_date_time": end}
    return make_subscription(
        subscription_id, status="inactive", **timestamps, **columns
    )


def test_overbilling_does_not_offset_underbilling(spark, tables):
    input_dir = tables(
        a_account=[make_account(n, mphone=n) for n in (1, 2, 3)],
        a_sub_schedule=[make_schedule(1)],
        rule_sheet=[make_rule(1, "0.5", "4", gateway="GW")],
        billing_transactions=[
            make_message(msisdn="1", dnstatus="Failed"),
            *messages(9, msisdn="2"),
        ],
    )
    missed_df = missed_revenue(spark, input_dir)
    assert values(missed_df, "short_users", "scheduled_amount", "missed_amount") == [
        (2, 18, 10)
    ]
    breaches_df = expectation_breaches(spark, input_dir)
    assert values(breaches_df, "below_users", "above_users", "within_users") == [
        (1, 1, 1)
    ]


def test_unbilled_subscribers_get_first_matching_root_cause(spark, tables):
    cases_by_operator = {
        "OP": [{"mphone": 100}, {"mphone": None}, {"mphone": 101}, {"mphone": 102}],
        "UNSCHEDULED": [{"mphone": 103}],
        "DOWN": [{"mphone": 104}],
    }
    overrides = [
        {"moperator": name, **case}
        for name, cases in cases_by_operator.items()
        for case in cases
    ]
    overrides.append({"mphone": 105, "shortcode": 4000})
    input_dir = tables(
        a_account=[
            make_account(account_id, **columns)
            for account_id, columns in enumerate(overrides)
        ],
        a_sub_schedule=[make_schedule(1, telco="OP,DOWN")],
        billing_transactions=[make_message(), make_message(msisdn="+101")],
    )
    causes_df = unbilled_root_causes(spark, input_dir)
    assert values(causes_df, "cause", "operator_code", "unbilled_users") == [
        ("no_phone", "OP", 1),
        ("no_schedule", "UNSCHEDULED", 1),
        ("phone_was_tried", "OP", 1),
        ("silent_connection", "DOWN", 1),
        ("silent_service", "OP", 1),
        ("skipped", "OP", 1),
    ]


def test_attempts_on_shared_phone_do_not_mask_root_cause(spark, tables):
    input_dir = tables(
        a_account=[
            make_account(1),
            make_account(2, alt_platform=1, moperator="DOWN"),
            make_account(3, mphone=101, moperator="NO DAYS"),
            make_account(4, mphone=int(MASKED_PHONE)),
            make_account(5, mphone=102),
        ],
        b_subscription=[make_subscription(1, tracking_id="Unknown")],
        a_sub_schedule=[
            make_schedule(1, telco="OP,DOWN"),
            make_schedule(2, telco="NO DAYS", frequency=""),
        ],
        billing_transactions=[make_message(), make_message(msisdn="+102")],
    )
    assert values(unbilled_root_causes(spark, input_dir), "cause", "operator_code") == [
        ("no_phone", "OP"),
        ("no_schedule", "NO DAYS"),
        ("phone_was_tried", "OP"),
        ("silent_connection", "DOWN"),
    ]


def test_rerouted_attempts_report_placeholder_matches_separately(spark, tables):
    input_dir = tables(
        b_subscription=[
            make_subscription(1, tracking_id="Unknown"),
            make_subscription(2, tracking_id="t"),
        ],
        billing_transactions=[
            *messages(9, gateway="SPARE"),
            make_message(gateway="SPARE", tracking_id="t"),
        ],
    )
    actual = values(
        rerouted_attempts(spark, input_dir), "by_placeholder", "total_transactions"
    )
    assert actual == [(False, 1), (True, 9)]


def test_recoverable_revenue_is_weighted_by_connection_delivery_rate(spark, tables):
    input_dir = tables(
        a_account=[
            make_account(1, mphone=1),
            make_account(2, mphone=2, servicegroup="GR_IDLE"),
        ],
        a_sub_schedule=[make_schedule(1)],
        billing_transactions=[
            *messages(20),
            *messages(20, gateway="POOR", dnstatus="Failed"),
            *messages(99, msisdn=MASKED_PHONE, dnstatus="Failed"),
        ],
    )
    amounts = values(
        recoverable_revenue(spark, input_dir), "gateway", "recoverable_amount"
    )
    assert amounts == [("GW", Decimal("4.50")), ("IDLE", Decimal("3.00"))]
    assert isinstance(amounts[0][1], Decimal)


def test_double_charges_match_within_one_minute_and_ignore_reloads(spark, tables):
    timestamps = {
        1: MONDAY,
        2: MONDAY,
        3: MONDAY + 60 * SECOND,
        4: MONDAY + 120 * SECOND + MICROSECOND,
    }
    charges = [make_message(ts, trx_id=trx_id) for trx_id, ts in timestamps.items()]
    unrelated_rows = [
        make_message(MONDAY, trx_id=5, tariff=Decimal(1)),
        make_message(MONDAY, dnstatus="Failed"),
    ]
    double_charges_df = double_charges(
        spark, tables(billing_transactions=charges * 2 + unrelated_rows)
    )
    assert values(double_charges_df, "trx_id", "previous_trx_id") == [(2, 1), (3, 2)]


def test_retry_chain_can_span_all_partitions(spark, tables, small_hot_keys):
    tied_failures = messages(3000, MONDAY, dnstatus="Failed")
    retries = [
        make_message(MONDAY + 6 * HOUR),
        make_message(MONDAY + 6 * HOUR, dnstatus=None),
    ]
    attempt_after_gap = make_message(MONDAY + 12 * HOUR + MICROSECOND)
    chains_df = retry_chains(
        spark,
        tables(billing_transactions=[*tied_failures, *retries, attempt_after_gap]),
    )
    assert values(chains_df, "chain_length", "chains", "delivered_chains") == [
        (1, 2, 1),
        (3001, 1, 1),
    ]


def test_only_charges_between_or_after_subscriptions_are_refundable(spark, tables):
    subscriber = {
        "msisdn": "200",
        "platform": "b",
        "service_identifier2": "daily",
        "tracking_id": "t",
    }
    day_offsets = [*range(-1, 8), 5]
    input_dir = tables(
        b_subscription=[
            make_ended_subscription(1, MONDAY, MONDAY + DAY, tracking_id="t"),
            make_ended_subscription(2, MONDAY + 3 * DAY, MONDAY + 4 * DAY),
            make_subscription(3, create_date_time=MONDAY + 6 * DAY),
        ],
        billing_transactions=[
            make_message(MONDAY + n * DAY, trx_id=n, **subscriber) for n in day_offsets
        ],
    )
    assert values(
        billed_after_cancellation(spark, input_dir), "trx_id", "ended_at"
    ) == [
        (2, MONDAY + DAY),
        (5, MONDAY + 4 * DAY),
        (5, MONDAY + 4 * DAY),
    ]


def test_time_to_first_attempt_is_computed_per_subscription(spark, tables):
    input_dir = tables(
        b_subscription=[
            make_ended_subscription(1, MONDAY, MONDAY + HOUR, tracking_id="t"),
            make_subscription(2, create_date_time=MONDAY + HOUR, tracking_id="t"),
            make_subscription(3, create_date_time=MONDAY + DAY, tracking_id="t"),
        ],
        billing_transactions=[
            make_message(MONDAY - SECOND, tracking_id="t"),
            make_message(MONDAY + HOUR, tracking_id="t", dnstatus="Failed"),
            make_message(MONDAY + 2 * HOUR - MICROSECOND, tracking_id="t"),
        ],
    )
    latency_df = time_to_first_attempt(spark, input_dir)
    assert values(
        latency_df, "accountid", "seconds_to_attempt", "seconds_to_delivery"
    ) == [
        ("1", 3600, None),
        ("2", 0, 3599),
        ("3", None, None),
    ]


def test_day_without_attempts_is_a_volume_drop(spark, tables):
    volumes = {1: 4, 2: 6, 3: 9, 4: 100}
    history = [
        row
        for weeks_ago, count in volumes.items()
        for row in messages(count, MONDAY - weeks_ago * WEEK)
    ]
    drops_df = volume_drops(
        spark, tables(billing_transactions=history), weeks_checked=1
    )
    assert values(drops_df, "day", "attempts", "baseline") == [(MONDAY.date(), 0, 7.5)]


def test_placeholders_do_not_link_identity_clusters(spark, tables):
    edges = [("p", "c"), ("q", "c"), ("q", "b"), ("b", "z")]
    edges += [(MASKED_PHONE, "b"), (MASKED_PHONE, "z"), ("p", "Unknown")]
    rows = [
        make_message(msisdn=phone, tracking_id=tracking_id)
        for phone, tracking_id in edges
    ]
    clusters_df = subscriber_identity_clusters(spark, tables(billing_transactions=rows))
    cluster_sizes = Counter(values(clusters_df, "cluster_id", "phones", "tracking_ids"))
    assert cluster_sizes == {("b", 2, 2): 4, ("z", 1, 1): 2}


def test_unbilled_output_is_partitioned_by_team_and_drops_stale_partitions(
    spark, tables, tmp_path
):
    def write_and_list_partitions(team):
        input_dir = tables(
            a_account=[make_account(1)],
            rule_sheet=[make_rule(1, gateway="GW", handled_by=team)],
        )
        unbilled_subscribers(spark, input_dir, output=tmp_path)
        return [
            path.name for path in tmp_path.glob("unbilled/2024-01-08_2024-01-15/team=*")
        ]

    assert write_and_list_partitions("north") == ["team=north"]
    assert write_and_list_partitions("south") == ["team=south"]


def test_audit_sample_takes_up_to_five_per_service_and_is_deterministic_per_seed(
    spark, any_tables
):
    input_dir = any_tables
    key_length = len(SERVICE_KEY)
    sql = f"SELECT {', '.join(SERVICE_KEY)}, accountid FROM ({build_query('unbilled_subscribers')})"
    population = fetch_sql_rows(input_dir, sql)
    stratum_sizes = Counter(row[:key_length] for row in population)
    sample = unbilled_audit_sample(spark, input_dir).collect()

    assert sorted(row[: key_length + 2] for row in sample) == sorted(
        (*service, n + 1, size)
        for service, size in stratum_sizes.items()
        for n in range(min(size, 5))
    )
    sampled_keys = {(*row[:key_length], row.accountid) for row in sample}
    assert len(sampled_keys) == len(sample) and sampled_keys <= set(population)

    tables = open_tables(spark, input_dir)
    repartitioned_tables = tables.replace(a_account=tables["a_account"].repartition(5))
    assert to_multiset(
        unbilled_audit_sample(spark, repartitioned_tables).collect()
    ) == to_multiset(sample)
    assert to_multiset(
        unbilled_audit_sample(spark, input_dir, seed=1).collect()
    ) != to_multiset(sample)
