"""Tests for the models: accuracy on a holdout week and behavior on synthetic cases."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from feetrace.columns import (
    MAX_EXPECTED_TRANSACTIONS,
    MIN_EXPECTED_TRANSACTIONS,
    ROUTE_KEY,
    SERVICE_KEY,
)
from feetrace.definitions import build_query
from feetrace.functions.dates import midnight
from feetrace.models import attribution
from feetrace.models.forecast import volume_forecast
from feetrace.models.patterns import (
    cluster_shapes,
    service_anomaly_ranking,
    service_pattern_clusters,
)
from feetrace.models.suggestions import rule_sheet_suggestions
from feetrace.plans.stages import service_catalog
from feetrace.settings import DEFAULTS, Settings
from feetrace.sources.tables import open_tables
from tests.compare import run_sql, fetch_sql_rows, values
from tests.tables import (
    DAY,
    MONDAY,
    WEEK,
    make_account,
    make_dataframe,
    messages,
    make_rule,
)


def to_pandas(df):
    return pd.DataFrame(df.collect(), columns=df.columns)


def reference_auc(labels, scores):
    """Compute ROC AUC: the probability that a positive outscores a negative, ties counting half."""
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_forecast_outperforms_daily_mean_baseline(spark, samples):
    folder = samples / "sf0.01"
    baseline = run_sql(
        folder,
        """SELECT country_code, gateway, count(*) / 35 AS usual FROM billing_transactions
        WHERE tariff > 0 AND ts >= DATE '2023-12-04' AND ts < DATE '2024-01-08'
            AND country_code IS NOT NULL AND gateway IS NOT NULL
        GROUP BY ALL""",
    ).to_pandas()
    forecasts = to_pandas(volume_forecast(spark, folder)).merge(baseline, how="outer")

    assert len(forecasts) == 7 * len(baseline) and (forecasts.forecast >= 0).all()
    errors = (
        forecasts[["forecast", "usual"]].sub(forecasts.attempts, axis=0).abs().sum()
    )
    assert errors.forecast < 0.8 * errors.usual


def test_forecast_covers_every_day_for_gateways_with_history(spark, messy):
    query = """SELECT country_code, gateway, ts::DATE FROM billing_transactions
        WHERE tariff > 0 AND country_code || gateway NOT NULL AND ts >= DATE '2023-12-04'"""
    daily_counts = Counter(fetch_sql_rows(messy, query))
    known_gateways = {
        (country, gateway)
        for country, gateway, day in daily_counts
        if day < MONDAY.date()
    }
    forecasts = volume_forecast(spark, messy).collect()

    assert sorted(row[:4] for row in forecasts) == sorted(
        (*key, day, daily_counts[(*key, day)])
        for key in known_gateways
        for day in DEFAULTS.week.days
    )
    assert all(0 <= row.forecast < np.inf for row in forecasts)


def test_forecast_ignores_outages_and_target_week_data(spark, tables):
    steady = [
        row for weeks in (5, 4, 2, 1) for row in messages(40, MONDAY - weeks * WEEK)
    ]
    recent = messages(6, MONDAY - WEEK + DAY, gateway="NEW")
    this_week = [*messages(3), *messages(9, gateway="UNSEEN")]
    forecast_df = volume_forecast(
        spark, tables(billing_transactions=steady + recent + this_week)
    )
    nonzero_df = forecast_df.where("attempts + forecast > 0")
    assert values(nonzero_df, "gateway", "day", "attempts", "forecast") == [
        ("GW", MONDAY.date(), 3, 40.0),
        ("NEW", (MONDAY + DAY).date(), 0, 6.0),
    ]


def assert_factors_fit(cells):
    product = cells.attempts * cells[list(attribution.FACTORS)].prod(axis=1)
    assert np.isfinite(product).all() and np.allclose(product, cells.expected_failures)
    for level in attribution.FACTORS.values():
        sums = cells.groupby(level)[["failures", "expected_failures"]].sum()
        assert list(sums.expected_failures) == pytest.approx(
            list(sums.failures), rel=1e-3, abs=0.5
        )


def test_failure_factors_reproduce_marginal_totals(spark, any_tables):
    query = f"""
        SELECT country_code, gateway, operator_code, ts::DATE, count(*), count(*) FILTER (NOT paid)
        FROM ({build_query("attempt_messages")})
        WHERE week_start = DATE '2024-01-08' AND country_code || gateway || operator_code NOT NULL
        GROUP BY ALL
    """
    cells = attribution.failure_attribution(spark, any_tables)
    assert values(cells, *cells.columns[:6]) == sorted(
        fetch_sql_rows(any_tables, query)
    )
    assert_factors_fit(to_pandas(cells))


def test_gateway_factor_controls_for_operator_mix(spark):
    cells = spark.createDataFrame(
        [
            ("GR", "one", "poor", 1, 9000, 3600),
            ("GR", "one", "good", 1, 1000, 100),
            ("GR", "two", "poor", 1, 1000, 400),
            ("GR", "two", "good", 1, 9000, 900),
            ("GR", "flawless", "good", 1, 50, 0),
        ],
        ["country_code", "gateway", "operator_code", "day", "attempts", "failures"],
    )
    fitted = to_pandas(attribution.fit_factors(cells))
    assert_factors_fit(fitted)
    factors = dict(zip(fitted.gateway, fitted.gateway_factor))
    assert (
        factors["one"] == pytest.approx(factors["two"], rel=0.01)
        and factors["flawless"] == 0
    )


def test_factors_approaching_zero_converge_in_few_iterations(spark, monkeypatch):
    rows = [("GR", f"g{n}", f"o{n}", 1, 2000, 1000) for n in range(4)]
    rows += [("GR", f"g{n}", f"o{n + 1}", 1, 1000, 0) for n in range(3)]
    columns = [
        "country_code",
        "gateway",
        "operator_code",
        "day",
        "attempts",
        "failures",
    ]
    monkeypatch.setattr(attribution, "count", lambda: range(60))
    assert_factors_fit(
        to_pandas(
            attribution.fit_factors(spark.createDataFrame(rows, columns).coalesce(1))
        )
    )


def test_services_are_assigned_to_nearest_centroid(spark, any_tables):
    report = run_sql(any_tables, build_query("report_per_subscriber")).to_pandas()
    assignments = to_pandas(service_pattern_clusters(spark, any_tables))
    services = assignments.merge(report, on=[*SERVICE_KEY, "active_users"])
    features = services.filter(like="trx_").div(services.active_users, axis=0)
    centroids = features.groupby(services.cluster).mean()
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert len(services) == len(assignments) == len(report) and list(
        centroids.index
    ) == [0, 1, 2, 3, 4]
    assert np.allclose(
        services.distance, distances[range(len(services)), services.cluster]
    )
    assert np.allclose(services.distance, distances.min(axis=1))


def test_seeded_clustering_is_independent_of_partitioning(spark):
    points = np.random.default_rng(0).random((60, 2)).tolist()
    points_df = spark.createDataFrame(enumerate(points), "id int, shape array<double>")
    first, second = (
        cluster_shapes(df, 5, seed=3) for df in (points_df, points_df.repartition(3))
    )
    assert values(first, "id", "cluster") == values(second, "id", "cluster")


def test_one_cluster_per_distinct_vector_when_fewer_than_k(spark):
    df = spark.createDataFrame([([1.0, 0.0],), ([0.0, 1.0],), ([1.0, 0.0],)], ["shape"])
    assert values(cluster_shapes(df, 5, 0), "cluster", "distance") == [
        (0, 0),
        (1, 0),
        (1, 0),
    ]


def make_operator_tables(attempts_by_operator):
    """Build ten subscribers per operator with the given weekly attempt counts, current week last."""
    accounts, transactions = [], []
    for operator, weekly_attempts in attempts_by_operator.items():
        for _ in range(10):
            account_id = len(accounts)
            accounts.append(
                make_account(account_id, mphone=account_id, moperator=operator)
            )
            for weeks_ago, attempts in enumerate(reversed(weekly_attempts)):
                transactions += messages(
                    attempts, MONDAY - weeks_ago * WEEK, msisdn=str(account_id)
                )
    return {"a_account": accounts, "billing_transactions": transactions}


def test_service_that_stopped_billing_this_week_ranks_first(spark, tables):
    history = {
        "steady": [2] * 6,
        "never": [0] * 6,
        "broke": [2] * 5 + [0],
        "muted": [2] * 5 + [0],
    }
    folder = tables(
        **make_operator_tables(history),
        rule_sheet=[make_rule(1, "-1", "-1", operator_code="muted")],
    )
    ranking = service_anomaly_ranking(spark, folder)
    assert values(
        ranking, "place", "operator_code", "shifted_share", F.col("score") > 10
    ) == [
        (1, "broke", 1.0, True),
        (2, "never", 0.0, False),
        (3, "steady", 0.0, False),
    ]


def test_billing_spike_ranks_first_and_all_services_are_ranked(spark, tables):
    history = {f"steady{n}": [8] * 2 for n in range(30)} | {"runaway": [8] * 5 + [80]}
    ranking = service_anomaly_ranking(
        spark, tables(**make_operator_tables(history)), Settings(history_weeks=2)
    )
    assert values(ranking.where("score > 1"), "place", "operator_code") == [
        (1, "runaway")
    ]
    assert values(ranking, "place") == list(range(1, 32))


def test_anomaly_scores_match_normalized_g_statistic(spark, messy):
    query = f"""
        SELECT {", ".join(SERVICE_KEY)},
            week_start = DATE '2024-01-08' AS is_now, total_transactions AS bucket
        FROM ({build_query("weekly_subscriber_attempts")})
        NATURAL JOIN ({build_query("unmuted_services")})
    """
    expected = {}
    for service, weeks in run_sql(messy, query).to_pandas().groupby(list(SERVICE_KEY)):
        observed = pd.crosstab(weeks.is_now, weeks.bucket).to_numpy()
        if len(observed) == 2:
            expected_counts = (
                np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
            )
            statistic = (
                2 * (observed * np.log(np.maximum(observed, 1) / expected_counts)).sum()
            )
            expected[service] = statistic / max(observed.shape[1] - 1, 1)

    ranking = service_anomaly_ranking(spark, messy)
    scores = {row[:-1]: row[-1] for row in values(ranking, *SERVICE_KEY, "score")}
    assert scores == pytest.approx(expected, abs=1e-9)


def collect_suggestions(spark, folder):
    return sorted(row[2:-1] for row in rule_sheet_suggestions(spark, folder).collect())


def test_similar_routes_share_one_suggested_rule(spark, tables):
    folder = tables(
        **make_operator_tables({"one": [2] * 6, "two": [3] * 5 + [9], "never": [0] * 6})
    )
    assert collect_suggestions(spark, folder) == [
        ("*", "3000", "QUIZ", 2, 3, "missing", None, 2, 100, 0.5)
    ]


def test_outlier_route_gets_override_of_wildcard_rule(spark, tables):
    history = {f"alike{n}": [2] * 6 for n in range(20)} | {"daily": [7] * 6}
    rules = rule_sheet_suggestions(spark, tables(**make_operator_tables(history)))
    assert values(
        rules, "place", "operator_code", MAX_EXPECTED_TRANSACTIONS, "routes"
    ) == [
        (1, "*", 2, 20),
        (2, "daily", 7, 1),
    ]


def test_suggestions_skip_correctly_configured_and_muted_routes(spark, tables):
    keys = {
        "gateway": "GW",
        "service_identifier1": "3000",
        "service_identifier2": "QUIZ",
    }
    folder = tables(
        **make_operator_tables(
            dict.fromkeys(["open", "stale", "sound", "muted"], [2] * 6)
        ),
        rule_sheet=[
            make_rule(1, "5", "7", operator_code="stale", **keys),
            make_rule(2, "1", "3", operator_code="sound"),
            make_rule(3, "-1", "-1", operator_code="muted"),
        ],
    )
    assert collect_suggestions(spark, folder) == [
        ("open", "3000", "QUIZ", 2, 2, "missing", None, 1, 50, 1.0),
        ("stale", "3000", "QUIZ", 2, 2, "outdated", 1, 1, 50, 1.0),
    ]


def test_no_suggestions_remain_after_applying_them(spark, any_tables):
    tables = open_tables(spark, any_tables)
    suggestions = rule_sheet_suggestions(spark, tables).collect()
    columns = [*ROUTE_KEY, MIN_EXPECTED_TRANSACTIONS, MAX_EXPECTED_TRANSACTIONS]
    prepended_rules = [
        {"rule_order": -position} | {name: str(row[name]) for name in columns}
        for position, row in enumerate(suggestions, start=1)
    ]
    updated_tables = tables.replace(
        rule_sheet=tables["rule_sheet"].union(
            make_dataframe(spark, "rule_sheet", prepended_rules)
        )
    )

    def get_muted_services(source):
        return values(service_catalog(spark, source).where("muted"), *SERVICE_KEY)

    assert suggestions and rule_sheet_suggestions(spark, updated_tables).collect() == []
    assert get_muted_services(updated_tables) == get_muted_services(tables)


def test_suggested_thresholds_generalize_to_holdout_week(spark, samples):
    rules = to_pandas(rule_sheet_suggestions(spark, samples / "sf0.1"))
    rules = rules.dropna(subset="share_within")
    assert len(rules) < rules.routes.sum()
    assert np.average(rules.share_within, weights=rules.subscriber_weeks) > 0.85
