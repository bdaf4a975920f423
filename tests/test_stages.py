"""Tests for the business rules of each audit stage, using hand-computed expected results."""

from decimal import Decimal

from feetrace.plans import stages
from feetrace.plans.drilldown import drill_down_pasted_lines, drill_down_selector
from feetrace.settings import PhoneMatch, Policy, Settings
from feetrace.storage.paths import SharedPath
from feetrace.storage.publishing import read_published
from tests.compare import values
from tests.tables import (
    HOUR,
    MONDAY,
    NEXT_MONDAY,
    SECOND,
    make_account,
    make_message,
    messages,
    make_rule,
    make_schedule,
    make_subscription,
)


def test_subscribers_must_be_active_for_entire_week(spark, tables):
    start = MONDAY + 8 * HOUR
    end = NEXT_MONDAY + 8 * HOUR
    folder = tables(
        a_account=[
            make_account(1, createdate=start - SECOND),
            make_account(2, createdate=start),
            make_account(3, status="I", updatedate=end),
            make_account(4, status="I", updatedate=end - SECOND),
            make_account(5, status="a", updatedate=None),
            make_account(6, country_code="ZA"),
        ],
        b_subscription=[
            make_subscription(11, create_date_time=MONDAY - SECOND),
            make_subscription(12, create_date_time=MONDAY),
            make_subscription(13, status="inactive", update_date_time=NEXT_MONDAY),
            make_subscription(14, status="A", update_date_time=NEXT_MONDAY - SECOND),
            make_subscription(15, operator_id=404),
        ],
    )
    active = values(stages.active_subscribers(spark, folder), "accountid", "status")
    assert active == [("1", "A"), ("11", "A"), ("13", "I"), ("3", "I")]


def test_unmatched_lookups_use_placeholder_values(spark, tables):
    folder = tables(
        a_account=[make_account(1, serviceid=404, shortcode=None)],
        b_subscription=[
            make_subscription(2, product_distribution_id=404),
            make_subscription(
                3,
                product_distribution_id=None,
                scenario_service_id=None,
                gateway_id=404,
            ),
        ],
    )
    columns = [
        "accountid",
        "gateway",
        "serviceid",
        "service_identifier1",
        "service_identifier2",
    ]
    assert values(stages.active_subscribers(spark, folder), *columns) == [
        ("1", "GW", "404", "None", "None"),
        ("2", "GW", "9", "Club", "Unknown"),
        ("3", None, "-1", "Unknown", "Unknown"),
    ]


def test_selects_current_schedule_per_operator(spark, tables):
    folder = tables(
        a_sub_schedule=[
            make_schedule(1, telco="active,undated"),
            make_schedule(2, telco="active,inactive", status="I", updatedate=MONDAY),
            make_schedule(3, telco="inactive", status=None),
            make_schedule(4, telco="undated", updatedate=None),
            make_schedule(9, telco="tie, spaced"),
            make_schedule(10, telco="tie,tie"),
            make_schedule(11, telco=None),
        ]
    )
    assert dict(
        values(stages.current_schedules(spark, folder), "operator_code", "scheduleid")
    ) == {
        "active": "1",
        "inactive": "2",
        "undated": "4",
        "tie": "10",
        " spaced": "9",
        "Unknown": "11",
    }


def test_schedule_join_spans_platforms_and_keeps_unmatched_subscribers(spark, tables):
    folder = tables(
        a_account=[make_account(1), make_account(2, moperator=None)],
        b_subscription=[make_subscription(3, scenario_service_id=1)],
        a_sub_schedule=[make_schedule(1)],
    )
    scheduled = stages.scheduled_subscribers(spark, folder)
    assert values(scheduled, "accountid", "tariff", "billing_days", "frequency") == [
        ("1", Decimal(2), "1,3,5", 3),
        ("2", Decimal(-1), "", -1),
        ("3", Decimal(2), "1,3,5", 3),
    ]


def test_selects_most_specific_rule_and_breaks_ties_by_order(spark, tables):
    folder = tables(
        a_account=[
            make_account(1),
            make_account(2, serviceid=404),
            make_account(3, serviceid=404, moperator="OTHER"),
            make_account(4, serviceid=404, moperator="MUTED"),
        ],
        rule_sheet=[
            make_rule(1, "-1", "-1", handled_by="never"),
            make_rule(
                2,
                "-1",
                "?",
                gateway="GW",
                operator_code="OP",
                service_identifier1="3000",
            ),
            make_rule(3, service_identifier2="QUIZ", gateway="", handled_by="first"),
            make_rule(4, service_identifier2="QUIZ", gateway="*", handled_by="second"),
            make_rule(5, " -2", "-1.0", operator_code="MUTED"),
        ],
    )
    columns = [
        "operator_code",
        "service_identifier2",
        "rule_order",
        "handled_by",
        "muted",
    ]
    assert values(stages.service_catalog(spark, folder), *columns) == [
        ("MUTED", "None", 5, "?", True),
        ("OP", "None", 2, "?", False),
        ("OP", "QUIZ", 3, "first", False),
        ("OTHER", "None", None, "?", False),
    ]


def test_attempts_include_only_positive_tariff_messages_in_audit_week(spark, tables):
    folder = tables(
        a_account=[make_account(1)],
        billing_transactions=[
            make_message(MONDAY),
            make_message(NEXT_MONDAY - SECOND, dnstatus="delivered"),
            make_message(NEXT_MONDAY),
            make_message(MONDAY - SECOND),
            make_message(None),
            make_message(tariff=Decimal(0)),
            make_message(tariff=None),
        ],
    )
    totals = stages.attempts_per_subscriber(spark, folder)
    assert values(totals, "total_transactions", "delivered_transactions") == [(2, 1)]


def test_tracking_id_is_sole_join_key_when_present(spark, tables):
    subscriber_fields = {
        "msisdn": "200",
        "platform": "b",
        "service_identifier2": "daily",
    }
    folder = tables(
        b_subscription=[
            make_subscription(1, tracking_id="t1"),
            make_subscription(2, tracking_id="t2"),
            make_subscription(3, tracking_id="Unknown"),
            make_subscription(4),
        ],
        billing_transactions=[
            *messages(2, tracking_id="t1", **subscriber_fields),
            *messages(2, tracking_id="t1", msisdn="999"),
            *messages(5, **subscriber_fields),
        ],
    )
    linked = values(
        stages.linked_attempts(spark, folder), "accountid", "total_transactions"
    )
    assert linked == [("1", 2), ("1", 2), ("2", 0), ("3", 5), ("4", 2), ("4", 5)]


def test_phone_matching_follows_country_policy(spark, tables):
    countries = ["BE", "GR", "IQ"]
    overrides = [
        {},
        {"platform": None},
        {"service_identifier2": "OTHER"},
        {"msisdn": "1"},
    ]
    folder = tables(
        a_account=[make_account(1, country_code=country) for country in countries],
        rule_sheet=[
            make_rule(n, country_code=country) for n, country in enumerate(countries)
        ],
        billing_transactions=[
            make_message(country_code=country, **override)
            for country in countries
            for override in overrides
        ],
    )

    def get_country_totals(policy):
        df = stages.attempts_per_subscriber(spark, folder, Settings(policy=policy))
        return dict(values(df, "country_code", "total_transactions"))

    assert get_country_totals(Policy()) == {"BE": 3, "IQ": 2, "GR": 1}
    assert get_country_totals(Policy(phone_match={"GR": PhoneMatch.PHONE})) == {
        "BE": 1,
        "IQ": 1,
        "GR": 3,
    }


def test_composite_join_keys_do_not_collide(spark, tables):
    folder = tables(
        a_account=[make_account(1), make_account(2, mphone=None)],
        billing_transactions=[
            make_message(msisdn="100Q", service_identifier2="UIZ"),
            make_message(msisdn=None, tracking_id="100"),
        ],
    )
    assert values(
        stages.attempts_per_subscriber(spark, folder), "total_transactions"
    ) == [0, 0]


def test_selector_filters_on_specified_service_columns(spark, tables):
    folder = tables(
        a_account=[
            make_account(1),
            make_account(2, moperator=None),
            make_account(3, alt_platform=1),
        ]
    )

    def select_account_ids(**selector):
        df = drill_down_selector(spark, folder, country="GR", selector=selector)
        return values(df, "accountid")

    assert select_account_ids(active_users=5) == ["1", "2", "3"]
    assert select_account_ids(platform="a_main", operator_code="OP", frequency=-1) == [
        "1"
    ]
    assert select_account_ids(operator_code=None) == []


def test_invalid_lines_are_reported_without_blocking_valid_lines(
    spark, tables, tmp_path
):
    service = "a_main\tGW\tOP\t3000\tQUIZ"
    lines = [
        "a_main",
        f"{service}\t -01 \tmore",
        f"{service}\t-1.0",
        None,
        "a_main\t",
        "a_main\t*",
    ]
    folder = tables(
        a_account=[make_account(1)],
        pasted_lines=[
            {"line_id": line_id, "country_code": "GR", "line": line}
            for line_id, line in enumerate(lines)
        ]
        + [{"line_id": 9, "line": "a_main"}],
    )
    assert values(
        drill_down_pasted_lines(spark, folder, output=tmp_path), "line_id"
    ) == [0, 1]
    rejected = read_published(
        SharedPath(spark, tmp_path / "rejected_lines/2024-01-08_2024-01-15")
    )
    assert values(rejected, "line_id", "problem") == [
        (2, "frequency_not_an_integer"),
        (3, "no_line"),
        (9, "no_country"),
    ]
