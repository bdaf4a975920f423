"""Tests for skew handling: results are exact and no single task processes an entire hot key."""

import re
from collections import Counter
from itertools import accumulate, groupby, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from feetrace.analysis.coverage import billing_coverage
from feetrace.catalog import QUERIES
from feetrace.definitions import build_query
from feetrace.operators.components import find_connected_components
from feetrace.operators.ordered import (
    DeduplicationSpec,
    find_adjacent_pairs,
    assign_blocks,
    with_running_aggregates,
)
from feetrace.operators.report import build_attempt_histogram
from feetrace.operators.skew import find_salt, join_lookup, repeat_rows
from feetrace.plans.audit import Audit
from feetrace.plans.drilldown import drill_down_selector
from tests.compare import assert_matches_sql, get_executed_plan, values
from tests.tables import make_message, make_subscription

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def count_rows_per_partition(df):
    return values(df.groupBy(F.spark_partition_id()).count(), "count")


@pytest.fixture
def skewed(spark):
    """Return 120,000 rows, half of which have key 0."""
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 1000)
    return spark.range(120_000, numPartitions=8).withColumn("key", key)


def test_aqe_splits_skewed_join_with_unmaterialized_aggregate(skewed, configure):
    size_configs = [
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ]
    configure(
        NO_BROADCAST | {f"spark.sql.adaptive.{name}": "10k" for name in size_configs}
    )
    joined = join_lookup(skewed, skewed.groupBy("key").count(), ["key"])
    total = joined.agg(F.sum("count"), F.sum("id"))

    assert "SortMergeJoin(skew=true)" in get_executed_plan(total)
    assert total.first()[0] == 60_000**2 + 500 * 120**2


def test_salting_distributes_hot_key_without_aqe(skewed, configure):
    configure(NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"})
    salt = find_salt(skewed, ["key"], spread_by=["id"])
    joined = join_lookup(
        skewed, skewed.filter("key < 2").groupBy("key").count(), ["key"], salt=salt
    )

    assert Counter(values(joined, "count")) == {60_000: 60_000, 120: 120, None: 59_880}
    assert max(count_rows_per_partition(joined)) < 30_000


def test_null_safe_join_is_opt_in(spark):
    df = spark.createDataFrame([("a", None), (None, "a")], "x string, y string")
    lookup_df = spark.createDataFrame([("a", None, 1)], "x string, y string, found int")
    assert values(join_lookup(df, lookup_df, ["x", "y"]), "found") == [None, None]
    assert values(
        join_lookup(df, lookup_df, ["x", "y"], nulls_match=True), "found"
    ) == [None, 1]


def test_repeat_rows_distributes_copies_across_partitions(spark):
    repeat_counts = [(1, 1), (2, 2_000), (3, 2_001), (4, 200_000)]
    copies = repeat_rows(
        spark.createDataFrame(repeat_counts, "id int, n long"), "n", spread_by=["id"]
    )
    assert values(copies.groupBy("id").count(), "id", "count") == repeat_counts
    assert max(count_rows_per_partition(copies)) < 50_000


def test_histogram_counts_pairs_without_materializing_them(spark, tables):
    subscription = make_subscription(1, tracking_id="Unknown")
    audit = Audit(
        spark,
        tables(b_subscription=[subscription], billing_transactions=[make_message()]),
    )
    exploded_ids = F.explode(F.sequence(F.lit(1), F.lit(100_000)).cast("array<string>"))
    subscribers = audit.scheduled.withColumn("accountid", exploded_ids)
    attempts = audit.attempt_groups.withColumn("msisdn", exploded_ids)
    histogram = build_attempt_histogram(subscribers, attempts, audit.policy)
    assert values(histogram, "attempts", "users") == [(1, 10**10)]


def test_assign_blocks_splits_hot_key_across_partitions(skewed):
    blocks, _ = assign_blocks(skewed, ["key"], ["id"])
    assert max(count_rows_per_partition(blocks)) < 25_000


def test_only_hot_keys_are_shuffled_more_than_once(skewed):
    duplicated_df = skewed.withColumn(
        "at", F.explode(F.array("id", F.col("id") + 50_000))
    )
    dedup_spec = DeduplicationSpec("id", [F.min("at").alias("at")])
    blocks, _ = assign_blocks(duplicated_df, ["key"], ["at"], dedup_spec)
    assert tuple(blocks.agg(F.count("*"), F.max("at")).first()) == (120_000, 119_999)
    assert max(count_rows_per_partition(blocks)) < 25_000

    blocks, window = assign_blocks(
        duplicated_df.filter("key > 0"), ["key"], ["at"], dedup_spec
    )
    plan = get_executed_plan(
        blocks.select(F.lag("at").over(window).alias("before")).filter("before = 1")
    )
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize("name", ["double_charges", "retry_chains"])
def test_splitting_hot_keys_preserves_results(spark, any_tables, small_hot_keys, name):
    assert_matches_sql(QUERIES[name](spark, any_tables), any_tables, build_query(name))


@pytest.fixture
def series():
    """Return sorted rows for one long series, one with a null key and many short ones."""
    choice = Random(0).choice
    names = sorted(choice(["hot", "hot", "", *"abcdefg"[: n % 8]]) for n in range(600))
    return [
        (
            name or None,
            3 * n + choice([0, 1, 2]),
            choice([None] * 30 + [choice(range(1000))]),
        )
        for n, name in enumerate(names)
    ]


@pytest.mark.parametrize("partitions", [1, 50])
def test_finds_adjacent_pairs_across_block_boundaries(
    spark, configure, series, partitions
):
    configure({"spark.sql.shuffle.partitions": partitions})
    df = spark.createDataFrame(series, "name string, at int, value int")
    pairs_df = find_adjacent_pairs(
        df, ["name"], ["at"], F.col("at") - F.col("previous_at") < 4
    )
    assert values(pairs_df, "at", "previous_at") == [
        (row[1], previous[1])
        for previous, row in pairwise(series)
        if previous[0] == row[0] and row[1] - previous[1] < 4
    ]


@pytest.mark.parametrize("partitions", [1, 50])
def test_running_aggregates_continue_across_block_boundaries(
    spark, configure, series, partitions
):
    configure({"spark.sql.shuffle.partitions": partitions})
    df = spark.createDataFrame(series, "name string, at int, value int")

    def max_ignore_nulls(*args):
        return max((value for value in args if value is not None), default=None)

    expected = []
    for _, group in groupby(series, key=lambda row: row[0]):
        _, timestamps, group_values = zip(*group)
        expected += zip(timestamps, accumulate(group_values, max_ignore_nulls))
    assert (
        values(
            with_running_aggregates(df, ["name"], ["at"], {"value": F.max}),
            "at",
            "value",
        )
        == expected
    )


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = Random(0)
    graphs = {
        "chain": list(pairwise(rng.sample(range(200), 200))),
        "hub": [(500, leaf) for leaf in range(1000) if leaf != 500],
        "tangle": [tuple(rng.sample(range(300), 2)) for _ in range(200)],
    }
    expected = []
    for name, pairs in graphs.items():
        components = {node: {node} for pair in pairs for node in pair}
        for src, dst in pairs:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
        expected += [
            (name, n, min(nodes)) for n, nodes in components.items() if n != min(nodes)
        ]

    edges = {
        (name, max(pair), min(pair)) for name, pairs in graphs.items() for pair in pairs
    }
    edges_df = spark.createDataFrame(edges, "graph string, node int, parent int")
    assert values(
        find_connected_components(edges_df, ["graph"]), "graph", "node", "parent"
    ) == sorted(expected)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, messy, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def find_scan(table, df):
        return re.search(rf".*{table}\.parquet.*", get_executed_plan(df)).group()

    coverage_df = billing_coverage(spark, messy)
    transactions_scan = find_scan("billing_transactions", coverage_df)
    assert (
        "GreaterThanOrEqual(ts,2024-01-08T00:00), LessThan(ts,2024-01-15T00:00)"
        in transactions_scan
    )
    assert not re.search("trx_id|loaded_at|gateway", transactions_scan)
    assert "LessThan(createdate,2024-01-08T08:00)" in find_scan(
        "a_account", coverage_df
    )

    country_df = drill_down_selector(spark, messy, selector={})
    for table in ("billing_transactions", "a_account"):
        assert "EqualTo(country_code,MY)" in find_scan(table, country_df)


@pytest.mark.parametrize(
    "name, scans",
    [
        ("weekly_review", 1),
        ("weekly_review_csv", 1),
        ("weekly_review_backfill", 1),
        ("platform_reconciliation", 1),
        ("unbilled_root_causes", 1),
        ("recoverable_revenue", 2),
    ],
)
def test_plans_scan_subscribers_once_and_avoid_slow_operators(
    spark, messy, monkeypatch, name, scans
):
    """`scans` is the expected number of warehouse scans, including checkpoint and write plans."""
    dfs, df_class = [], type(spark.range(0))
    checkpoint = df_class.checkpoint
    write = df_class.write.fget
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: dfs.append(df) or checkpoint(df)
    )
    monkeypatch.setattr(
        df_class, "write", property(lambda df: dfs.append(df) or write(df))
    )
    dfs.append(QUERIES[name](spark, messy))
    plans = "".join(df._jdf.queryExecution().sparkPlan().toString() for df in dfs)

    def count_scans(column):
        return len(re.findall(rf"FileScan parquet \[[^\]]*\b{column}#", plans))

    assert (
        count_scans("alt_platform"),
        count_scans("operator_id"),
        count_scans("ts"),
    ) == (1, 1, scans)
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin|EvalPython", plans)
