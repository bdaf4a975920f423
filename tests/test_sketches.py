"""Tests comparing sketch estimates with exact counts."""

import pytest

from feetrace.definitions import build_query
from feetrace.periods import Period
from feetrace.sketches.frequencies import (
    QUANTILES,
    approx_attempt_quantiles,
    approx_heavy_phones,
)
from feetrace.sketches.reach import (
    DailyPhoneSketches,
    approx_attempted_phones,
    approx_dropped_phones,
)
from feetrace.sketches.screening import approx_unbilled_screen
from tests.compare import to_multiset, fetch_sql_rows, values
from tests.tables import DAY, MONDAY, WEEK, make_dataframe, make_message, write_tables

ATTEMPTS_SQL = f"""(
    FROM ({build_query("attempt_messages")}) WHERE country_code IS NOT NULL AND msisdn IS NOT NULL
)"""


@pytest.fixture(scope="module", params=["messy", "crowded"])
def folder(request, messy, tmp_path_factory):
    """Provide the messy tables, or tables whose phone cardinality exceeds sketch capacity."""
    if request.param == "messy":
        return messy
    rows = [
        make_message(MONDAY - WEEK + n % 2 * DAY, msisdn=str(n)) for n in range(60_000)
    ]
    rows += [make_message(msisdn=str(max(n, 22_000))) for n in range(20_000, 70_000)]
    return write_tables(tmp_path_factory.mktemp("crowded"), billing_transactions=rows)


def index_by_key(rows, key_length):
    return {tuple(row[:key_length]): tuple(row[key_length:]) for row in rows}


def test_distinct_phone_estimates_are_within_five_percent(spark, folder):
    periods = {"day": "ts::DATE", "week": "week_start", "all": "NULL::DATE"}
    query = " UNION ALL ".join(
        f"""SELECT country_code, '{grain}', {start}, count(*), count(DISTINCT msisdn)
        FROM {ATTEMPTS_SQL} WHERE ts IS NOT NULL GROUP BY ALL"""
        for grain, start in periods.items()
    )
    exact = index_by_key(fetch_sql_rows(folder, query), 3)
    estimated = index_by_key(approx_attempted_phones(spark, folder).collect(), 3)

    assert estimated.keys() == exact.keys()
    for key, (attempts, phones) in exact.items():
        assert estimated[key] == (attempts, pytest.approx(phones, rel=0.05, abs=2))


def test_refresh_overwrites_only_the_given_period(spark, tmp_path):
    sketches = DailyPhoneSketches(spark, tmp_path)
    tuesday = MONDAY + DAY
    sketches.refresh(
        make_dataframe(
            spark, "billing_transactions", [make_message(), make_message(tuesday)]
        )
    )
    corrected = [make_message(tuesday, msisdn=phone) for phone in ("100", "101")]
    sketches.refresh(
        make_dataframe(spark, "billing_transactions", corrected),
        Period(tuesday.date(), (tuesday + DAY).date()),
    )
    assert values(
        sketches.estimates().filter("grain = 'week'"), "attempts", "phones"
    ) == [(3, 2)]


def test_dropped_phone_error_is_within_five_percent_of_two_week_union(spark, folder):
    query = f"""
        SELECT country_code, gateway, week_start, list(DISTINCT msisdn) FROM {ATTEMPTS_SQL}
        WHERE gateway IS NOT NULL AND week_start >= DATE '2023-12-04' GROUP BY ALL
    """
    weekly_phones = {
        key: set(phones)
        for key, (phones,) in index_by_key(fetch_sql_rows(folder, query), 3).items()
    }
    previous_week_phones = {
        (country, gateway, week_start + WEEK): phones
        for (country, gateway, week_start), phones in weekly_phones.items()
        if week_start < MONDAY.date()
    }
    estimated = index_by_key(approx_dropped_phones(spark, folder).collect(), 3)

    assert estimated.keys() == previous_week_phones.keys()
    for key, previous in previous_week_phones.items():
        current, (previous_count, dropped_count) = (
            weekly_phones.get(key, set()),
            estimated[key],
        )
        tolerance = max(2, 0.05 * len(previous | current))
        assert (previous_count, dropped_count) == pytest.approx(
            (len(previous), len(previous - current)), abs=tolerance
        )
        assert 0 <= dropped_count <= previous_count


def test_quantiles_are_observed_values_within_rank_error(spark, folder):
    query = f"""
        SELECT country_code, gateway, operator_code, list(n ORDER BY n) FROM (
            SELECT country_code, gateway, operator_code, msisdn, week_start, count(*) AS n
            FROM {ATTEMPTS_SQL}
            WHERE gateway IS NOT NULL AND operator_code IS NOT NULL
                AND week_start BETWEEN DATE '2023-12-04' AND DATE '2024-01-08'
            GROUP BY ALL
        ) GROUP BY ALL
    """
    exact = index_by_key(fetch_sql_rows(folder, query), 3)
    estimated = index_by_key(approx_attempt_quantiles(spark, folder).collect(), 3)

    assert estimated.keys() == exact.keys()
    for key, (observed,) in exact.items():
        size, maximum, *quantiles = estimated[key]
        assert (size, maximum) == (len(observed), observed[-1]) and quantiles == sorted(
            quantiles
        )
        for probability, estimate in zip(QUANTILES.values(), quantiles):
            ranks = [
                rank for rank, value in enumerate(observed, 1) if value == estimate
            ]
            assert (
                min(abs(rank - probability * size) for rank in ranks) <= size / 100 + 1
            )


def test_heavy_hitters_match_exact_result_at_one_percent_threshold(spark, folder):
    query = f"""
        SELECT country_code, msisdn, sum(count(*)) OVER (PARTITION BY country_code) AS n, count(*)
        FROM {ATTEMPTS_SQL} GROUP BY country_code, msisdn QUALIFY 100 * count(*) >= n
    """
    expected = fetch_sql_rows(folder, query)
    assert expected and to_multiset(
        approx_heavy_phones(spark, folder).collect()
    ) == to_multiset(expected)


def test_screen_finds_unbilled_subscribers_without_false_positives(spark, any_tables):
    query = f"""
        SELECT country_code, platform, accountid, msisdn, gateway, operator_code
        FROM ({build_query("active_subscribers")})
        ANTI JOIN (FROM {ATTEMPTS_SQL} WHERE week_start = DATE '2024-01-08')
            USING (country_code, msisdn)
        WHERE msisdn IS NOT NULL
    """
    flagged = approx_unbilled_screen(spark, any_tables).collect()
    assert flagged and to_multiset(flagged) == to_multiset(
        fetch_sql_rows(any_tables, query)
    )
