"""End-to-end tests for the weekly job: published outputs, reruns, resumption and failures."""

import csv
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feetrace.columns import SERVICE_KEY
from feetrace.definitions import build_query
from feetrace.plans.drilldown import drill_down_selector
from feetrace.plans.history import run_backfill
from feetrace.plans.weekly import run_weekly_review, weekly_review_wide
from feetrace.sources.rule_sheet import read_rules
from feetrace.sources.tables import SourceError, open_tables
from tests.compare import fetch_sql_rows, values
from tests.tables import (
    MONDAY,
    WEEK,
    make_account,
    make_message,
    messages,
    make_rule,
    make_schedule,
    make_subscription,
)

RUN_DATE = date(2024, 1, 17)
PERIOD_LABEL = "2024-01-08_2024-01-15"
SPECIAL_CHARS_NOTE = ' a, "b"\\\r\nγ '

SOURCES = {
    "a_account": [
        make_account(1),
        make_account(2, mphone=101),
        make_account(3, mphone=102, moperator="MUTED"),
        make_account(4, mphone=103, moperator=None),
        make_account(1, country_code="BE"),
    ],
    "b_subscription": [make_subscription(1, tracking_id="t1")],
    "a_sub_schedule": [make_schedule(1)],
    "rule_sheet": [
        make_rule(
            1,
            "1",
            "7",
            service_identifier2="QUIZ",
            handled_by="north",
            notes=SPECIAL_CHARS_NOTE,
        ),
        make_rule(2, "-1", "-1", service_identifier2="QUIZ", operator_code="MUTED"),
        make_rule(3, country_code="BE"),
        make_rule(4, country_code="NO"),
    ],
    "billing_transactions": [
        *messages(10),
        *messages(9, msisdn="102"),
        *messages(2, tracking_id="t1", msisdn="200", platform="b"),
        make_message(tracking_id="t1", msisdn="200", platform="b", gateway="SPARE"),
    ],
}


def read_csv_records(path):
    with open(path, encoding="utf-8", newline="") as file:
        return list(csv.reader(file))


def list_visible_entries(folder):
    return sorted(
        path.name for path in Path(folder).iterdir() if path.name[0] not in "._"
    )


def collect_nonempty_buckets(review):
    return values(
        review.report.filter("users > 0"),
        "country_code",
        "platform",
        "attempts",
        "users",
    )


def test_run_publishes_all_formats_and_rerun_overwrites_them(spark, tables, tmp_path):
    review = run_weekly_review(spark, RUN_DATE, tables(**SOURCES), tmp_path)

    assert collect_nonempty_buckets(review) == [
        ("BE", "a_main", 0, 1),
        ("GR", "a_main", 0, 1),
        ("GR", "a_main", 10, 1),
        ("GR", "b", 1, 1),
        ("GR", "b", 2, 1),
    ]
    assert sorted(map(tuple, review.reconciliation.collect())) == [
        ("BE", "a_main", 1, 0, 0),
        ("GR", "a_main", 4, 19, 19),
        ("GR", "b", 1, 3, 3),
    ]

    header, platform_a, platform_b = read_csv_records(
        tmp_path / "csv" / PERIOD_LABEL / "GR.csv"
    )
    assert (
        header[5:8] + header[12:]
        == "frequency active_users handled_by notes 0 1 2 10".split()
    )
    assert platform_a[:8] == ["a_main", "GW", "OP", "3000", "QUIZ", "3", "2", "north"]
    assert platform_a[12:] == [SPECIAL_CHARS_NOTE, "1", "0", "0", "1"]
    assert platform_b[12:] == ["?", "0", "1", "1", "0"]
    assert read_csv_records(tmp_path / "csv" / PERIOD_LABEL / "BE.csv")[0][12:] == [
        "notes",
        "0",
    ]

    sheet = (
        pq.read_table(tmp_path / "sheet" / PERIOD_LABEL / "country=GR")
        .sort_by("platform")
        .to_pydict()
    )
    assert sheet["Users without transactions"] == [1, 0]
    assert sheet["Users with transactions"] == [1, 2]
    assert {"operator_code", "Handled by", "Receives DNs"} <= sheet.keys()

    rules_muting_be = [
        *SOURCES["rule_sheet"],
        make_rule(5, "-1", "-1", country_code="BE", gateway="GW"),
    ]
    other_week_dir = tmp_path / "csv" / "2024-01-01_2024-01-08"
    other_week_dir.mkdir()
    rerun = run_weekly_review(
        spark, RUN_DATE, tables(rule_sheet=rules_muting_be), tmp_path
    )

    assert rerun.reused_countries == ["BE", "GR", "NO"]
    assert [row[0] for row in collect_nonempty_buckets(rerun)] == ["GR"] * 4
    assert list_visible_entries(tmp_path / "csv" / PERIOD_LABEL) == ["GR.csv"]
    assert list_visible_entries(tmp_path / "sheet" / PERIOD_LABEL) == ["country=GR"]
    assert list_visible_entries(
        tmp_path / "csv" / "_replaced" / PERIOD_LABEL / "1"
    ) == ["BE.csv", "GR.csv"]
    assert other_week_dir.exists()


def test_wide_report_has_sorted_bucket_columns_for_all_countries(spark, tables):
    wide_df = weekly_review_wide(spark, tables(**SOURCES))
    assert wide_df.columns[-5:] == ["notes", "trx_0", "trx_1", "trx_2", "trx_10"]
    assert [row[:2] + row[-4:] for row in wide_df.collect()] == [
        ("BE", "a_main", 1, 0, 0, 0),
        ("GR", "a_main", 1, 0, 0, 1),
        ("GR", "b", 0, 1, 1, 0),
    ]


def test_wide_report_contains_all_nonempty_buckets(spark, messy):
    unpivoted_rows = [
        (*row[: len(SERVICE_KEY)], int(name.removeprefix("trx_")), users)
        for row in weekly_review_wide(spark, messy).collect()
        for name, users in row.asDict().items()
        if name.startswith("trx_") and users
    ]
    reference_sql = f"""SELECT {", ".join(SERVICE_KEY)}, attempts, users
        FROM ({build_query("weekly_review")}) WHERE users > 0 ORDER BY ALL"""
    assert unpivoted_rows == fetch_sql_rows(messy, reference_sql)


def test_saved_country_extracts_exclude_late_rows_until_refresh(
    spark, tables, tmp_path
):
    accounts = [make_account(1), make_account(1, country_code="BE")]
    run_weekly_review(spark, RUN_DATE, tables(a_account=accounts), tmp_path)
    updated_source = tables(
        a_account=accounts,
        rule_sheet=[make_rule(1), make_rule(2, country_code="BE")],
        billing_transactions=[make_message(), make_message(country_code="BE")],
    )

    resumed = run_weekly_review(spark, RUN_DATE, updated_source, tmp_path)
    assert resumed.reused_countries == ["GR"]
    assert collect_nonempty_buckets(resumed) == [
        ("BE", "a_main", 1, 1),
        ("GR", "a_main", 0, 1),
    ]

    as_reported_df = drill_down_selector(
        spark, updated_source, country="GR", selector={}, review=tmp_path
    )
    assert values(as_reported_df, "total_transactions") == [0]

    refreshed = run_weekly_review(
        spark, RUN_DATE, updated_source, tmp_path, refresh=True
    )
    assert refreshed.reused_countries == []
    assert collect_nonempty_buckets(refreshed) == [
        ("BE", "a_main", 1, 1),
        ("GR", "a_main", 1, 1),
    ]


def test_invalid_source_fails_run_without_publishing(spark, tables, tmp_path):
    folder = Path(tables(**SOURCES))
    pq.write_table(pa.table({"trx_id": [1]}), folder / "billing_transactions.parquet")
    with pytest.raises(SourceError, match="tariff"):
        run_weekly_review(spark, RUN_DATE, folder, tmp_path)

    # Deliberately corrupt the Parquet file.
    (folder / "billing_transactions.parquet").write_text("not parquet")
    with pytest.raises(Exception, match="billing_transactions"):
        run_weekly_review(spark, RUN_DATE, folder, tmp_path)

    assert list_visible_entries(tmp_path) == ["extracts"]
    repaired_source = tables(
        rule_sheet=SOURCES["rule_sheet"],
        billing_transactions=SOURCES["billing_transactions"],
    )
    assert (
        len(
            collect_nonempty_buckets(
                run_weekly_review(spark, RUN_DATE, repaired_source, tmp_path)
            )
        )
        == 5
    )


def test_report_includes_custom_rule_sheet_columns(spark, tables, tmp_path):
    rules_path = tmp_path / "rules.csv"
    rules_path.write_text(
        "country_code,gateway,operator_code,service_identifier1,service_identifier2,"
        'minimum_expected_transactions,maximum_expected_transactions,"due, `approx.`",score\n'
        "GR,GW,,,,1,,soon,007\n"
    )
    source = open_tables(spark, tables(a_account=[make_account(1)]))
    source = source.replace(rule_sheet=read_rules(spark, rules_path))
    review = run_weekly_review(spark, RUN_DATE, source, tmp_path)

    assert tuple(review.report.first())[-4:] == ("1", "?", "soon", "007")
    assert read_csv_records(tmp_path / "csv" / PERIOD_LABEL / "GR.csv")[0][-3:] == [
        "due, `approx.`",
        "score",
        "0",
    ]


def test_backfill_overwrites_only_requested_weeks(spark, tables, tmp_path):
    week1, week2, week3 = ((MONDAY - n * WEEK).date() for n in (2, 1, 0))
    folder = tables(
        a_account=[make_account(1)], billing_transactions=messages(2, MONDAY - WEEK)
    )

    def read_history():
        return values(
            spark.read.parquet(str(tmp_path / "history")), "week_start", "attempts"
        )

    run_backfill(spark, week1, week3, folder, tmp_path)
    assert read_history() == [(week1, 0), (week2, 2), (week3, 0)]
    assert list_visible_entries(tmp_path / "history" / f"week={week2}") == [
        "country=GR"
    ]

    assert run_backfill(spark, week2, week2, tables(), tmp_path).isEmpty()
    assert read_history() == [(week1, 0), (week3, 0)]


def test_four_country_report_matches_hand_computed_results(spark, tables):
    updated_at = datetime(2023, 6, 1)
    alternate_route = {
        "servicegroup": "XX_GW1",
        "moperator": "OP1",
        "shortcode": 3001,
    }
    my, be, iq = ({"country_code": code} for code in ("MY", "BE", "IQ"))

    def make_attempts(count, country, phone, keyword, platform, **overrides):
        fields = {"msisdn": phone, "service_identifier2": keyword, "platform": platform}
        return messages(count, country_code=country, **fields, **overrides)

    keywords = [
        ("MY", 1, "ON KW0"),
        ("MY", 2, "KW2"),
        ("BE", 1, "ON KW0"),
        ("IQ", 1, "KW1"),
        ("GR", 1, "KW0"),
    ]
    folder = tables(
        a_service=[
            dict(zip(["country_code", "serviceid", "smskeyword"], row))
            for row in keywords
        ],
        a_account=[
            make_account(1, mphone=601, **my),
            make_account(2, mphone=602, **my),
            make_account(
                5, mphone=605, moperator="OP1", serviceid=2, shortcode=3002, **my
            ),
            make_account(6, mphone=606, moperator=None, **my),
            make_account(7, mphone=321, **be),
            make_account(8, mphone=961, **alternate_route, **iq),
            make_account(9, mphone=301, moperator="OP2"),
        ],
        b_operator=[{"id": 1, "fqn": "OP1", **my}],
        b_gateway=[{"id": 1, "code": "gw1"}],
        b_subscription=[
            make_subscription(n, msisdn=f"60{n}", tracking_id=f"T{n}") for n in (3, 4)
        ],
        a_sub_schedule=[
            make_schedule(1, telco="OP,OP1", **my),
            make_schedule(2, frequency="1", status="I", updatedate=updated_at, **my),
            make_schedule(3, frequency="1", status="I", **be),
            make_schedule(4, frequency="2,4", status="I", updatedate=updated_at, **be),
            make_schedule(5, telco="OP1", frequency="1,2,3,4", updatedate=None, **iq),
            make_schedule(6, telco="OP1", frequency="1", updatedate=updated_at, **iq),
        ],
        billing_transactions=[
            *make_attempts(3, "MY", "601", "KW0", "a_main"),
            *make_attempts(2, "MY", "603", "daily", "b", tracking_id="T3"),
            *make_attempts(
                1, "MY", "603", "daily", "b", tracking_id="T3", gateway="GW9"
            ),
            *make_attempts(4, "MY", "604", "daily", "b"),
            *make_attempts(9, "MY", "605", "KW2", "a_main"),
            *make_attempts(2, "BE", "321", "OTHER", "b"),
            *make_attempts(1, "IQ", "961", "KW1", "b"),
            *make_attempts(5, "IQ", "961", "OTHER", "a_main"),
            *make_attempts(2, "GR", "301", "KW0", "b"),
        ],
        rule_sheet=[
            make_rule(
                1,
                gateway="GW",
                operator_code="OP",
                service_identifier1="3000",
                handled_by="1",
                **my,
            ),
            make_rule(2, "1", "3", service_identifier2="KW0", handled_by="2", **my),
            make_rule(3, "2", "2", service_identifier2="KW0", handled_by="3", **my),
            make_rule(
                4, "-1", "-1.0", service_identifier1="3002", handled_by="4", **my
            ),
            make_rule(5, "-1", "2", gateway="GW1", handled_by="5", **my),
            make_rule(6, "-1", "-1", handled_by="6", **be),
            make_rule(7, "-1", "?", operator_code="OP1", handled_by="7", **iq),
            make_rule(8, "1", "1", gateway="GW1", handled_by="8"),
        ],
    )
    report_df = weekly_review_wide(spark, folder)
    columns = [
        "country_code",
        "service_identifier2",
        "frequency",
        "active_users",
        "handled_by",
    ]
    assert report_df.select(*columns, report_df.colRegex("`trx_.*`")).collect() == [
        ("BE", "ON KW0", 2, 1, "?", 0, 0, 1, 0),
        ("GR", "KW0", -1, 1, "?", 1, 0, 0, 0),
        ("IQ", "KW1", 4, 1, "7", 0, 1, 0, 0),
        ("MY", "KW0", 3, 2, "2", 1, 0, 0, 1),
        ("MY", "daily", -1, 2, "5", 1, 1, 1, 0),
    ]


def test_numeric_selector_matches_string_identifier(spark, tables):
    result_df = drill_down_selector(
        spark, tables(**SOURCES), country="GR", selector={"service_identifier1": 3000}
    )
    assert values(result_df, "accountid") == ["1", "2", "3", "4"]
