"""Tests that check queries against hand-computed results and cross-query invariants."""

from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feetrace.catalog import QUERIES
from feetrace.plans.audit import Audit
from tests.compare import values
from tests.tables import (
    DAY,
    HOUR,
    LONG_AGO,
    MONDAY,
    NEXT_MONDAY,
    SECOND,
    WEEK,
    make_account,
    make_message,
    make_rule,
    make_schedule,
    make_subscription,
    write_tables,
)

WEDNESDAY = MONDAY + 2 * DAY
FRIDAY = MONDAY + 4 * DAY
PLATFORM_A_ZONE = 8 * HOUR
ONE, TWO = Decimal("1.00"), Decimal("2.00")
THIS_WEEK_FILTER = "week_start = '2024-01-08'"


def make_status_log(accountid, *entries):
    return [
        {"change_id": 10 * accountid + n, "country_code": "GR", "accountid": accountid}
        | {"changed_at": timestamp + PLATFORM_A_ZONE, "status": status}
        for n, (timestamp, status) in enumerate(entries)
    ]


def make_schedule_change(change_id, effective_at, billing_days):
    route = {"country_code": "GR", "serviceid": 1, "operator_code": "OP"}
    return route | {
        "change_id": change_id,
        "effective_at": effective_at,
        "billing_days": billing_days,
    }


# Accounts 1 and 2 share a billed phone number. 3 was billed only last week and was suspended for a day.
# 4 cancelled on Wednesday and was charged twice afterwards. 5 to 7 use an operator with no traffic.
SOURCE_TABLES = {
    "a_account": [
        make_account(1),
        make_account(2, createdate=LONG_AGO + WEEK, updatedate=LONG_AGO + WEEK),
        make_account(3, mphone=101),
        make_account(4, mphone=102, status="I", updatedate=WEDNESDAY + PLATFORM_A_ZONE),
        *(make_account(n, mphone=100 + n, moperator="DEAD") for n in (5, 6, 7)),
        make_account(8, mphone=108, moperator="MUTED"),
        make_account(9, mphone=None, moperator=None),
        make_account(10, country_code="MY"),
    ],
    "b_subscription": [
        make_subscription(n, msisdn=f"20{n}", tracking_id=f"t{n}") for n in (21, 22, 23)
    ],
    "a_sub_schedule": [make_schedule(1)],
    "rule_sheet": [
        make_rule(1, service_identifier2="QUIZ", billing_frequency="2"),
        make_rule(2, "-1", "-1", service_identifier2="QUIZ", operator_code="MUTED"),
        make_rule(3, service_identifier2="QUIZ"),
        make_rule(4),
        make_rule(5, gateway="NOWHERE"),
        make_rule(6, country_code=None),
    ],
    "billing_transactions": [
        make_message(MONDAY - WEEK),
        make_message(MONDAY - WEEK, msisdn="101", dnstatus="Failed"),
        make_message(MONDAY),
        make_message(WEDNESDAY),
        make_message(
            FRIDAY, gateway="SPARE", tariff=Decimal("2.50"), loaded_at=NEXT_MONDAY + DAY
        ),
        make_message(msisdn="+101"),
        make_message(FRIDAY, msisdn="102", trx_id=-1),
        make_message(FRIDAY + SECOND, msisdn="102", trx_id=-2),
        make_message(FRIDAY + HOUR, msisdn="102", trx_id=-3, tariff=-TWO),
        make_message(msisdn="105", service_identifier2="OTHER"),
        make_message(msisdn="108", operator_code=None),
        *(
            make_message(msisdn=f"20{n}", tracking_id=f"t{n}", dnstatus="Failed")
            for n in (21, 22, 23)
        ),
    ],
    "a_account_history": [
        *make_status_log(
            3,
            (LONG_AGO, "A"),
            (WEDNESDAY, "A"),
            (WEDNESDAY, "S"),
            (WEDNESDAY + DAY, "A"),
        ),
        *make_status_log(4, (LONG_AGO, "A"), (MONDAY, "A")),
    ],
    "a_schedule_history": [
        make_schedule_change(1, LONG_AGO, "1"),
        make_schedule_change(3, MONDAY - DAY, "1"),
        make_schedule_change(2, MONDAY, "1,3,5"),
    ],
    "refund_ledger": [
        {"entry_id": 1, "refund_trx_id": -3, "charge_trx_id": -1},
        {"entry_id": 2, "refund_trx_id": -3, "charge_trx_id": -2},
        {"entry_id": 3, "charge_trx_id": -1, "payout": ONE},
    ],
}

# Maps each query name to (filter condition, columns to select, expected rows).
EXPECTED_RESULTS = {
    "late_rows_restatement": (
        "true",
        "attempts users_first users_final change",
        [(1, 0, 2, 2)],
    ),
    "weekly_subscriber_attempts": (
        "accountid IN ('3', '4') AND week_start >= '2024-01-01'",
        "accountid total_transactions",
        [("3", 0), ("3", 1), ("4", 0)],
    ),
    "subscription_spans": (
        "ended_at IS NOT NULL",
        "accountid createdate ended_at",
        [("4", LONG_AGO - PLATFORM_A_ZONE, WEDNESDAY)],
    ),
    "report_per_subscriber": (
        "true",
        "platform operator_code active_users trx_0 trx_1 trx_3",
        [
            ("a_main", "DEAD", 3, 3, 0, 0),
            ("a_main", "OP", 3, 1, 0, 2),
            ("b", "OP", 3, 0, 3, 0),
        ],
    ),
    "top_unbilled_services": (
        "true",
        "place operator_code unbilled_users cumulative_share",
        [(1, "DEAD", 3, 0.75), (2, "OP", 1, 1.0)],
    ),
    "coverage_rollup": (
        "level IN ('all', 'operator')",
        "level services silent_services active_users unbilled_users paying_users",
        [
            ("all", 3, 1, 9, 4, 2),
            ("operator", 1, 1, 3, 3, 0),
            ("operator", 2, 0, 6, 1, 2),
        ],
    ),
    "coverage_week_over_week": (
        f"{THIS_WEEK_FILTER} AND operator_code = 'OP'",
        "platform unbilled_users previous_share newly_unbilled recovered",
        [("a_main", 1, 0.25, 1, 0), ("b", 0, 1.0, 0, 3)],
    ),
    "unbilled_segments": (
        "true",
        "operator_code unbilled_users lift",
        [("DEAD", 3, 2.5)] * 16,
    ),
    "frequency_disagreements": (
        "true",
        "frequency sheet_frequency observed_frequency observed_users disagrees",
        [(-1, None, 1, 3, False), (-1, 2, None, 0, False), (3, 2, 3, 2, True)],
    ),
    "schedule_day_adherence": (
        "true",
        "due subscriptions attempted",
        [(False, 3, 0)] * 4 + [(True, 3, 2)] * 3,
    ),
    "tariff_mismatches": (
        "true",
        "charged_tariff attempts subscriptions delivered_difference",
        [(Decimal("2.50"), 2, 2, ONE)],
    ),
    "unbilled_near_matches": (
        "true",
        "accountid near_attempts same_text_attempts same_keyword_attempts",
        [("3", 1, 0, 1), ("5", 1, 1, 0)],
    ),
    "review_blind_spots": (
        "true",
        "subscriptions reason",
        [
            (1, "country_not_reviewed"),
            (1, "muted"),
            (1, "no_gateway_or_operator"),
            (3, "no_rule"),
            (6, "covered"),
        ],
    ),
    "rule_usage_audit": (
        "true",
        "rule_order services_fitted services_won users_governed verdict",
        [
            (1, 3, 2, 6, "used"),
            (2, 1, 1, 1, "used"),
            (3, 3, 0, 0, "shadowed"),
            (4, 0, 0, 0, "all_wildcards"),
            (5, 0, 0, 0, "unmatched"),
            (6, 0, 0, 0, "no_country"),
        ],
    ),
    "schedule_gaps": (
        "true",
        "operator_code gap subscriptions",
        [
            (None, "no_schedule", 1),
            ("DEAD", "no_schedule", 3),
            ("MUTED", "no_schedule", 1),
        ],
    ),
    "subscription_validation": (
        "true",
        "id problem",
        [(9, "no_operator"), (9, "no_phone")],
    ),
    "orphan_attempts": (
        "true",
        "msisdn total_transactions known_subscriber",
        [("+101", 1, False), ("102", 2, True), ("105", 1, True)],
    ),
    "shared_attempt_credit": (
        "true",
        "gateway by_tracking_id by_phone excess_transactions",
        [("GW", 0, 2, 2), ("SPARE", 0, 2, 1)],
    ),
    "rerouted_attempts": (
        "true",
        "operator_code used_gateway used_operator_code subscriptions total_transactions",
        [("MUTED", "GW", None, 1, 1), ("OP", "SPARE", "OP", 2, 2)],
    ),
    "link_policy_comparison": (
        "true",
        "policy unbilled multi_matched credited_transactions",
        [
            ("phone", 4, 2, 8),
            ("phone_keyword", 5, 2, 7),
            ("phone_keyword_platform", 5, 2, 7),
        ],
    ),
    "duplicate_subscriptions": (
        "true",
        "msisdn subscriptions platforms",
        [("100", 2, ["a_main"])],
    ),
    "daily_active_base": (
        "opening != closing",
        "day opening started ended closing",
        [(WEDNESDAY.date(), 9, 0, 1, 8)],
    ),
    "delivery_by_connection": (
        f"{THIS_WEEK_FILTER} AND gateway = 'GW' AND operator_code = 'OP'",
        "attempts phones delivered collected refunded",
        [(9, 7, 6, 6 * TWO, TWO)],
    ),
    "review_calendar": (
        "run_date > '2024-01-14'",
        "period_label attempts_loaded attempts_final",
        [("2024-01-08_2024-01-15", 10, 11)],
    ),
    "subscription_active_periods": (
        "accountid IN ('1', '3', '4')",
        "accountid active_from active_to",
        [
            ("1", LONG_AGO - PLATFORM_A_ZONE, None),
            ("3", LONG_AGO, WEDNESDAY),
            ("3", WEDNESDAY + DAY, None),
            ("4", LONG_AGO, None),
        ],
    ),
    "review_membership_audit": (
        "true",
        "accountid finding active_seconds",
        [("3", "wrongly_counted", 6 * 86_400), ("4", "wrongly_left_out", 7 * 86_400)],
    ),
    "schedule_change_impact": (
        "true",
        "old_billing_days subscribers_before rate_before subscribers_after attempts_after",
        [("1", 4, 0.75, 3, 8)],
    ),
    "refund_reconciliation": (
        "true",
        "trx_id double_charge after_cancellation refunded owed state",
        [(-2, True, True, TWO, 0, "settled"), (-1, False, True, ONE, ONE, "partial")],
    ),
    "cohort_retention_revenue": (
        f"{THIS_WEEK_FILTER} AND country_code = 'GR' AND platform = 'a_main'",
        "subscriptions retained paying collected",
        [(1, 1, 1, Decimal("6.50")), (8, 7, 2, 3 * TWO)],
    ),
    "review_workbook": (
        "true",
        "row_no slice(cells,12,9)",
        [
            (
                1,
                [
                    "",
                    "",
                    "",
                    "# of users with a given number of transactions this week",
                    "",
                ],
            ),
            (
                2,
                [
                    "Active users",
                    "Users without transactions",
                    "Users with transactions",
                    "1",
                    "2",
                ],
            ),
            (3, ["3", "3", "0", "0", "0"]),
            (4, ["3", "1", "4", "2", "2"]),
            (5, ["3", "0", "3", "3", "0"]),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the queries concurrently and return futures of their rows, keyed by query name."""
    folder = write_tables(tmp_path_factory.mktemp("world"), **SOURCE_TABLES)

    def run_query(name):
        condition, columns, _ = EXPECTED_RESULTS[name]
        return values(
            QUERIES[name](spark, folder).filter(condition),
            *map(F.expr, columns.split()),
        )

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(run_query, name) for name in EXPECTED_RESULTS}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_hand_computed_results(results, name):
    assert results[name].result() == EXPECTED_RESULTS[name][2]


def test_credited_attempts_equal_total_minus_orphans_plus_shared_excess(spark, messy):
    def sum_column(query_name, column="total_transactions"):
        df = Audit(spark, messy).in_reviewed_countries(
            QUERIES[query_name](spark, messy)
        )
        return df.agg(F.sum(column)).first()[0]

    shared_excess = sum_column("shared_attempt_credit", "excess_transactions")
    matched_attempts = sum_column("attempts_per_user") - sum_column("orphan_attempts")
    assert sum_column("linked_attempts") == matched_attempts + shared_excess
