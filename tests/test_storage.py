"""Tests for stored tables, extract snapshots and publishing, with a focus on interrupted writes."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feetrace.periods import Period
from feetrace.plans.extracts import attempts_per_user
from feetrace.storage.paths import SharedPath, folder_name, folder_name_expr
from feetrace.storage.publishing import publish, read_published
from feetrace.storage.scratch import resolve_output_folder, get_shared_folder
from feetrace.storage.snapshots import ExtractStore
from feetrace.storage.tables import MergedTable, StoredTable
from tests.compare import values
from tests.tables import make_message

PERIOD = Period(date(2024, 1, 8), date(2024, 1, 15))
EDGE_CASE_NAMES = [
    "MY",
    "my",
    "",
    None,
    "a/b",
    "a b",
    "a-b",
    "..",
    "_x",
    "é😀",
    "MY\n",
    "x" * 300,
    "*",
]


@pytest.fixture
def root(spark, tmp_path):
    return SharedPath(spark, tmp_path)


@pytest.fixture
def counts(spark):
    return lambda **by_country: spark.createDataFrame(
        by_country.items(), "country_code string, n long"
    )


def failing(rows):
    return rows.withColumn("n", F.col("n") + F.raise_error(F.lit("lost")).cast("long"))


def collect_contents(rows):
    return values(rows, "country_code", "n")


def add_up(rows):
    return rows.groupBy("country_code").agg(F.sum("n").alias("n"))


def test_folder_names_are_safe_unique_and_match_spark_expression(spark):
    names = [folder_name(value) for value in EDGE_CASE_NAMES]
    df = spark.createDataFrame([(value,) for value in EDGE_CASE_NAMES], "value string")
    assert [
        row[0] for row in df.select(folder_name_expr(F.col("value"))).collect()
    ] == names
    assert len(set(names)) == len(names) and names[:2] == ["MY", "my"]
    assert all(
        name.isascii() and len(name) < 65 and name[0] not in "._" for name in names
    )


def test_default_output_folder_is_under_shared_folder(spark):
    assert str(resolve_output_folder(spark)).startswith(get_shared_folder(spark))
    assert spark.conf.get("spark.checkpoint.dir", None) in (
        None,
        get_shared_folder(spark),
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_overwrite_replaces_only_specified_partitions(root, counts):
    table = StoredTable(root, F.col("country_code"))
    table.overwrite(counts(BE=1, GR=2, MY=3))
    previous_df = table.read()
    table.overwrite(counts(GR=20), parts=["GR", "MY"])

    assert collect_contents(StoredTable(root).read()) == [("BE", 1), ("GR", 20)]
    assert collect_contents(table.read(["BE", "NO"])) == [("BE", 1)]
    assert collect_contents(previous_df) == [("BE", 1), ("GR", 2), ("MY", 3)]
    assert sorted(Path(folder).name for folder in table.unused_folders()) == [
        "part=GR",
        "part=MY",
    ]


def test_reader_sees_commits_from_another_instance(root, counts):
    reader = StoredTable(root)
    with pytest.raises(FileNotFoundError):
        reader.read()
    StoredTable(root).overwrite(counts())
    assert reader.read().columns == ["country_code", "n"] and reader.read().isEmpty()


@pytest.mark.parametrize("max_pieces", [1, 2])
def test_merge_is_idempotent_per_batch(root, counts, max_pieces):
    table = MergedTable(root, F.col("country_code"), add_up, max_pieces)
    table.merge(counts(BE=1, GR=1), {"batch": 0})
    original_be_files = set(table.read(["BE"]).inputFiles())
    for batch_id in (1, 1, 2, 0, 3):
        table.merge(counts(GR=10), {"batch": batch_id})

    assert collect_contents(table.read()) == [("BE", 1), ("GR", 31)]
    assert set(table.read(["BE"]).inputFiles()) == original_be_files
    assert len(table.read(["GR"]).inputFiles()) <= max_pieces


def test_merge_compacts_small_batches_without_rewriting_large_files(
    spark, root, counts
):
    table = MergedTable(root, None, add_up, max_pieces=2)
    table.merge(
        spark.range(50_000).selectExpr("md5(string(id)) AS country_code", "id AS n")
    )
    large_files = set(table.read().inputFiles())
    for _ in range(5):
        table.merge(counts(GR=1).coalesce(1))

    files = set(table.read().inputFiles())
    assert large_files < files and len(files - large_files) <= 2
    assert collect_contents(table.read().filter("country_code = 'GR'")) == [("GR", 5)]


def test_failed_merge_preserves_previous_state(root, counts):
    MergedTable(root, None, add_up).merge(counts(GR=1), {"batch": 0})
    with pytest.raises(Exception, match="lost"):
        MergedTable(root, None, failing, max_pieces=1).merge(
            counts(GR=10), {"batch": 1}
        )

    table = MergedTable(root, None, add_up)
    assert collect_contents(table.read()) == [("GR", 1)]
    table.merge(counts(GR=10), {"batch": 1})
    assert collect_contents(table.read()) == [("GR", 11)]


def test_concurrent_write_conflict_raises_and_preserves_first_commit(root, counts):
    def aggregate_with_concurrent_append(rows):
        StoredTable(root).append(counts(BE=5))
        return add_up(rows)

    StoredTable(root).overwrite(counts(GR=1))
    with pytest.raises(FileExistsError):
        MergedTable(root, None, aggregate_with_concurrent_append, max_pieces=1).merge(
            counts(GR=10)
        )
    assert collect_contents(StoredTable(root).read()) == [("BE", 5), ("GR", 1)]


def test_saved_country_extracts_are_reused_even_if_empty(root, counts):
    store = ExtractStore(root)

    def fetch(rows, *countries, **options):
        snapshot = store.fetch("n", PERIOD, lambda: rows, countries or None, **options)
        return collect_contents(snapshot.rows), snapshot.reused

    updated_df = counts(BE=2, GR=2, MY=2, ZA=2)
    assert fetch(counts(BE=1, MY=1), "BE", "GR") == ([("BE", 1)], False)
    assert fetch(None, "GR") == ([], True)
    assert fetch(updated_df, "BE", "GR", "MY") == ([("BE", 1), ("MY", 2)], False)
    assert fetch(updated_df) == ([("BE", 1), ("MY", 2), ("ZA", 2)], False)
    assert fetch(counts(GR=3), "BE", "GR", refresh=True) == ([("GR", 3)], False)
    assert fetch(None) == ([("GR", 3), ("MY", 2), ("ZA", 2)], True)
    assert fetch(counts(BE=4), refresh=True) == ([("BE", 4)], False)


def test_extract_is_keyed_by_period_start_and_end(root, counts):
    store = ExtractStore(root)
    store.fetch("n", PERIOD, lambda: counts(GR=1))
    assert not store.fetch("n", Period(PERIOD.start, date(2024, 1, 9)), counts).reused


def test_failed_or_uncommitted_extract_is_not_saved(root, counts):
    store = ExtractStore(root)
    with pytest.raises(Exception, match="lost"):
        store.fetch("n", PERIOD, lambda: failing(counts(GR=1)), ["GR"])
    store.table("n", PERIOD).stage(counts(GR=2))

    assert store.finished(["n"], PERIOD, ["GR"]) == []
    assert collect_contents(
        store.fetch("n", PERIOD, lambda: counts(GR=3), ["GR"]).rows
    ) == [("GR", 3)]


def test_saved_attempts_are_sorted_across_files_and_preserve_msisdn_strings(
    spark, tables, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    phones = ["", *(f"{number:03}" for number in range(50)), None]
    folder = tables(
        billing_transactions=[make_message(msisdn=phone) for phone in reversed(phones)]
    )
    attempts_per_user(spark, folder, output=tmp_path)

    files = sorted(
        tmp_path.glob(f"extracts/attempts/{PERIOD.label}/data/*/part=GR/*.parquet")
    )
    phones_per_file = [
        pq.ParquetFile(file).read()["msisdn"].to_pylist() for file in files
    ]
    assert len(files) > 1 and sum(phones_per_file, []) == phones


def test_publish_preserves_edge_case_partition_values(spark, root):
    df = spark.createDataFrame(
        [(name, 1) for name in EDGE_CASE_NAMES], "country_code string, n long"
    )
    assert collect_contents(
        publish(df, root, "week", country="country_code")
    ) == collect_contents(df)


def test_failed_publish_preserves_previous_version(root, counts):
    publish(counts(GR=1), root, "week", country="country_code")
    with pytest.raises(Exception, match="lost"):
        publish(failing(counts(GR=2)), root, "week", country="country_code")
    assert collect_contents(read_published(root / "week")) == [("GR", 1)]
    assert (
        collect_contents(publish(counts(), root, "week", country="country_code")) == []
    )


@pytest.mark.parametrize("moves, found", [(0, 1), (1, 1), (2, 2)])
def test_publish_interrupted_between_moves_loses_no_data(
    root, counts, monkeypatch, moves, found
):
    publish(counts(GR=1), root, "week")
    allowed_moves = iter([SharedPath.move_to] * moves)
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(SharedPath, "move_to", lambda *paths: next(allowed_moves)(*paths))
        publish(counts(GR=2), root, "week")

    assert collect_contents(read_published(root / "week")) == [("GR", found)]
    assert collect_contents(publish(counts(GR=3), root, "week")) == [("GR", 3)]
