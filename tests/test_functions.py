"""Tests for date period helpers and column expressions."""

from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feetrace.functions import arrays, cells, dates, identifiers
from feetrace.periods import Period, review_week, weeks_between
from feetrace.settings import Policy, Settings

any_day = st.dates(date(2000, 1, 1), date(2100, 1, 1))


@pytest.fixture
def assert_maps(spark):
    """Provide an assertion that a column function maps each key of `cases` to its value."""

    def check(column_fn, cases, data_type="string"):
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"given {data_type}"
        )
        actual = [
            row[0] for row in input_df.select(column_fn(F.col("given"))).collect()
        ]
        assert dict(zip(cases, actual)) == cases

    return check


@given(any_day)
def test_review_week_is_last_complete_week(run_date):
    week = review_week(run_date)
    assert week.start.weekday() == 0 and len(week.days) == 7
    assert week.end <= run_date < week.end + timedelta(days=7)


@given(any_day, st.integers(1, 60))
def test_history_consists_of_consecutive_weeks(run_date, length):
    settings = Settings(run_date, length)
    assert [
        day for week in settings.weeks for day in week.days
    ] == settings.history.days
    assert (
        weeks_between(settings.history.start, settings.week.days[-1]) == settings.weeks
    )
    assert len(settings.weeks) == length


def test_periods_and_ranges_reject_end_before_start():
    with pytest.raises(ValueError):
        Period(date(2024, 1, 2), date(2024, 1, 1))
    with pytest.raises(ValueError):
        weeks_between(date(2024, 1, 8), date(2024, 1, 7))


def test_week_expressions_match_python_periods(assert_maps):
    days = Period(date(2023, 12, 30), date(2024, 1, 23)).days
    labels = {day: review_week(day).label for day in days}
    assert_maps(
        lambda day: dates.period_label(*dates.review_week_bounds(day)), labels, "date"
    )
    assert_maps(
        lambda day: dates.period_label(day, day), {days[0]: "2023-12-30"}, "date"
    )


def test_time_arithmetic_ignores_session_timezone_dst(assert_maps):
    def to_utc(text):
        local_ts = dates.parse_timestamp(text)
        return dates.shift_timezone(local_ts, timedelta(hours=8), dates.UTC).cast(
            "string"
        )

    def seconds_since_midnight(text):
        return dates.seconds_between(
            dates.midnight(date(2023, 10, 1)), dates.parse_timestamp(text)
        )

    assert_maps(to_utc, {"2023-10-01 10:15:00": "2023-10-01 02:15:00", None: None})
    assert_maps(seconds_since_midnight, {"2023-10-01 04:00:00.999999": 4 * 3600})


def test_gateway_normalization(assert_maps):
    assert_maps(identifiers.gateway_from_group, {"MY_gw": "gw", "MY": "", None: None})
    assert_maps(identifiers.gateway_from_code, {"Gw1": "GW1", None: None})


def test_platform_and_status(assert_maps):
    assert_maps(
        identifiers.platform_label, {1: "a_alt", 2: "a_main", None: "a_main"}, "int"
    )
    statuses = {"active": "A", "inactive": "I", "Active": "Active", None: None}
    assert_maps(identifiers.normalize_status, statuses)


def test_identifiers_are_normalized_to_digit_strings(spark):
    row = (60123456789.0, 7, "007", None)
    ids_df = spark.createDataFrame([row], "a double, b int, c string, d long")
    normalized_df = identifiers.normalize_identifiers(ids_df, ids_df.columns)
    assert tuple(normalized_df.first()) == ("60123456789", "7", "007", None)


def test_clean_keyword_is_single_pass_and_country_specific(assert_maps):
    def make_cleaner(country):
        return lambda keyword: identifiers.clean_keyword(
            keyword, F.lit(country), Policy()
        )

    assert_maps(
        make_cleaner("MY"),
        {"ON ACTION GAME": "ACTIGAME", "OON N X": "ON X", "on x": "on x"},
    )
    assert_maps(make_cleaner("BE"), {"ON QUIZ": "ON QUIZ"})


def test_clean_phone(assert_maps):
    cases = {
        " +49.0 ": "49",
        "0049": "49",
        "+0049": "0049",
        "4.0.0": "4.0",
        "4.0\n": "4.0\n",
    }
    assert_maps(identifiers.clean_phone, cases | {"00": None, "": None, None: None})


def test_thresholds_accept_only_decimal_numbers(assert_maps):
    valid_cases = {" 7 ": 7.0, "-1.0": -1.0, "+.5": 0.5, "2.": 2.0, "1e1": 10.0}
    invalid_cases = dict.fromkeys(
        ["?", "NA", "3-5", "NaN", "-Infinity", "1d", "0x1p3", "1\n", "", None]
    )
    assert_maps(cells.parse_threshold, valid_cases | invalid_cases)
    assert_maps(cells.parse_bound, {"0": 0.0, "-0.5": None})
    assert_maps(
        cells.parse_count, {" 03 ": 3, "-1": None, "3.0": None, "1234567890": None}
    )


def test_billing_days(assert_maps):
    assert_maps(cells.billing_frequency, {None: -1, "": 1, "1,1": 2, "1,2,": 3})
    wednesday = dates.date_literal(date(2024, 1, 10))
    assert_maps(
        lambda days: cells.bills_on(days, wednesday), {"1, 3 ": True, "13": False}
    )


def test_array_arithmetic(assert_maps):
    assert_maps(
        arrays.array_median, {(9, 1, 2): 2, (9, 1, 2, 3): 2.5, (): None}, "array<int>"
    )
    assert_maps(arrays.array_sum, {(1, 2): 3, (): 0}, "array<int>")
