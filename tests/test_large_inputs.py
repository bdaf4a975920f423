"""Tests that jobs over all messages minimize scans and shuffles and keep task sizes bounded."""

from functools import partial

import pytest

from feetrace.analysis.lifecycle import time_to_first_attempt
from feetrace.operators import skew
from feetrace.sources.tables import open_tables
from feetrace.storage.tables import MergedTable
from feetrace.streaming.alerts import FailureStreaks, OverbillingAlerts
from feetrace.streaming.ingest import DistinctMessages
from feetrace.streaming.job import read_messages
from tests.compare import values
from tests.costs import count_input_rows, count_shuffled_rows, stages_run
from tests.tables import (
    HOUR,
    MONDAY,
    WEEK,
    make_account,
    make_message,
    messages,
    make_rule,
    write_table,
)


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the target task size to 100 rows."""
    monkeypatch.setitem(vars(skew), "_ROWS_PER_TASK", 100)


@pytest.fixture
def store(spark, tables):
    """Provide a function that runs one batch through a job and returns the executed stages."""

    def process_batch(job, batch_id, rows):
        batch_df = open_tables(spark, tables(billing_transactions=rows))[
            "billing_transactions"
        ]
        with stages_run(spark) as stages:
            job.store(job.prepare(batch_df), {"stream": batch_id})
        return stages

    return process_batch


def test_new_messages_are_shuffled_once_into_small_tasks(
    spark, tmp_path, store, small_tasks
):
    job = DistinctMessages(spark, tmp_path)
    rows = messages(1_900)
    stages = store(job, 0, rows + rows[:100])
    assert values(job.result(), "trx_id") == [row["trx_id"] for row in rows]
    assert count_shuffled_rows(stages) < 2_100
    assert stages[-1].numTasks() == 20


def test_hot_keys_are_deduplicated_before_shuffle(
    spark, tmp_path, store, small_hot_keys
):
    job = DistinctMessages(spark, tmp_path)
    duplicate = make_message(trx_id=1)
    assert count_shuffled_rows(store(job, 0, [duplicate] * 2_000)) < 100
    store(
        job,
        1,
        [duplicate] * 2_000 + [duplicate | {"dnstatus": None}, make_message(trx_id=2)],
    )
    expected = [(1, None), (1, "Delivered"), (2, "Delivered")]
    assert values(job.result(), "trx_id", "dnstatus") == expected


def test_batch_is_scanned_once_before_range_shuffle(spark, tmp_path, store):
    job = DistinctMessages(spark, tmp_path)
    initial_rows = messages(40)
    next_week = MONDAY + WEEK
    store(job, 0, initial_rows)
    stages = store(job, 1, initial_rows + messages(8_000, next_week))
    assert job.result().count() == 8_040
    # The range shuffle takes two passes: one to sample partition bounds, one to shuffle the rows.
    assert count_input_rows(stages) < 3 * 8_040 + 1_000


@pytest.mark.parametrize("fraction", [0.0, 1.0])
def test_rows_with_nulls_are_deduplicated_regardless_of_sampling(
    spark, tmp_path, store, monkeypatch, fraction
):
    monkeypatch.setattr(skew, "_SAMPLE_FRACTION", fraction)
    job = DistinctMessages(spark, tmp_path)
    rows_with_nulls = [
        make_message(None, trx_id=1, msisdn=None),
        make_message(trx_id=3, country_code=None),
    ]
    for batch_id, rows in enumerate(
        [
            [],
            rows_with_nulls * 2,
            [make_message(trx_id=2)],
            [*rows_with_nulls, make_message(trx_id=1)],
        ]
    ):
        store(job, batch_id, rows)
    assert values(job.result(), "trx_id") == [1, 1, 2, 3]


def make_attempts_at_hours(hours, paid=(), **columns):
    status = {True: "Delivered", False: "Failed"}
    return [
        make_message(MONDAY + n * HOUR, dnstatus=status[n in paid], **columns)
        for n in hours
    ]


def test_streaks_shuffle_batch_once_and_store_minimal_state(spark, tmp_path, store):
    job, stages = FailureStreaks(spark, tmp_path), []
    for batch_id, hours in enumerate([range(100), range(100, 200)]):
        rows = [
            row
            for n in range(20)
            for row in make_attempts_at_hours(hours, (97, 194), msisdn=str(n))
        ]
        stages += store(job, batch_id, rows)
    assert (
        values(job.result(), "failures", "last_delivered_at")
        == [(5, MONDAY + 194 * HOUR)] * 20
    )
    assert count_shuffled_rows(stages) < 4_500
    assert sum(stage.outputRecords() for stage in stages) < 500


def test_hot_key_streak_is_reset_without_shuffling_its_rows(
    spark, tmp_path, store, small_hot_keys
):
    job = FailureStreaks(spark, tmp_path)
    null_keyword = {"service_identifier2": None}
    stages = store(
        job,
        0,
        make_attempts_at_hours(range(2_000), **null_keyword)
        + make_attempts_at_hours(range(6)),
    )
    stages += store(
        job, 1, make_attempts_at_hours([499, 499], paid=[499], **null_keyword)
    )
    assert values(job.result(), "service_identifier2", "failures") == [
        (None, 1_500),
        ("QUIZ", 6),
    ]
    assert count_shuffled_rows(stages) < 100


def test_streaks_count_and_sample_batch_in_one_pass(spark, tmp_path, store):
    job = FailureStreaks(spark, tmp_path)
    for batch_id, hours in enumerate([range(8_000), range(8_000, 16_000)]):
        stages = store(
            job, batch_id, make_attempts_at_hours(hours, paid=[7_990, 15_994])
        )
        assert count_input_rows(stages) < 2 * 8_000 + 100
    assert values(job.result(), "failures") == [5]


def test_streaks_detect_hot_keys_across_batch_and_state(
    spark, tmp_path, store, small_hot_keys, monkeypatch
):
    monkeypatch.setattr(skew, "_HOT_ROWS", 1_500)
    job = FailureStreaks(spark, tmp_path)
    store(job, 0, make_attempts_at_hours(range(1_000)))
    assert (
        count_shuffled_rows(store(job, 1, make_attempts_at_hours(range(1_000, 2_000))))
        < 100
    )
    assert values(job.result(), "failures") == [2_000]


def test_replay_is_idempotent_after_crash_between_event_and_streak_writes(
    spark, tmp_path, store, monkeypatch
):
    def simulate_crash(*_):
        raise RuntimeError("power cut")

    job = FailureStreaks(spark, tmp_path)
    store(job, 0, make_attempts_at_hours(range(4), paid=[0]))
    monkeypatch.setattr(job._streaks, "merge", simulate_crash)
    with pytest.raises(RuntimeError, match="power cut"):
        store(job, 1, make_attempts_at_hours([4, 5, 5]))
    restarted_job = FailureStreaks(spark, tmp_path)
    store(restarted_job, 1, make_attempts_at_hours([4, 5, 5]))
    assert values(restarted_job.result(), "failures", "last_delivered_at") == [
        (6, MONDAY)
    ]


def test_attempts_of_older_subscriptions_are_not_shuffled(spark, tables, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    unrelated_rows = [make_message(msisdn=str(phone)) for phone in range(1_000, 3_000)]
    # Platform A timestamps are eight hours ahead of message timestamps.
    input_dir = tables(
        a_account=[
            make_account(1, createdate=MONDAY + 8 * HOUR),
            make_account(2, mphone=1_000),
        ],
        billing_transactions=unrelated_rows
        + make_attempts_at_hours([-1, 1, 2, 3], paid=[-1, 2]),
    )
    with stages_run(spark) as stages:
        latency_df = time_to_first_attempt(spark, input_dir)
        assert values(latency_df, "seconds_to_attempt", "seconds_to_delivery") == [
            (3_600, 7_200)
        ]
    assert count_shuffled_rows(stages) < 100


@pytest.mark.parametrize("words", [4, 2**20])
def test_prefilter_has_no_false_negatives_regardless_of_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(skew, "_SCREEN_WORDS", words)
    candidate_ids = values(
        skew.prefilter_by_keys(spark.range(3_000), spark.range(0, 3_000, 10), ["id"]),
        "id",
    )
    assert [row_id for row_id in candidate_ids if row_id % 10 == 0] == list(
        range(0, 3_000, 10)
    )
    assert len(candidate_ids) < 3_000


@pytest.fixture
def open_alerts(spark, tmp_path, tables):
    """Provide a factory for alert jobs that share stored state and use a given rule maximum."""

    def create_job(maximum):
        input_dir = tables(
            rule_sheet=[make_rule(1, maximum=str(maximum), gateway="GW")]
        )
        return OverbillingAlerts(spark, tmp_path / "_job", input_dir)

    return create_job


def test_alerts_aggregate_in_small_tasks_without_state_operators(
    spark, tmp_path, open_alerts, small_tasks
):
    rows = [make_message(msisdn=str(n % 1_990)) for n in range(2_000)]
    write_table(tmp_path / "first.parquet", "billing_transactions", rows)
    job = open_alerts(1)
    with stages_run(spark) as stages:
        query = job.start(read_messages(spark, tmp_path))
        query.awaitTermination()
    assert values(job.result(), "msisdn", "attempts") == [
        (str(n), 2) for n in range(10)
    ]
    write_stages = [stage for stage in stages if stage.outputRecords()]
    assert {
        stage.numTasks() for stage in write_stages if stage.shuffleReadRecords() > 1_000
    } == {20}
    assert not query.lastProgress.stateOperators


def test_alerts_count_hot_key_without_shuffling_its_rows(
    open_alerts, store, small_hot_keys
):
    job = open_alerts(2)
    stages = store(job, 0, messages(2_000) + messages(3, msisdn="7"))
    assert values(job.result(), "attempts") == [3, 2_000]
    assert count_shuffled_rows(stages) < 100


def test_small_alerts_batch_writes_and_shuffles_few_rows(open_alerts, store):
    job = open_alerts(1)
    store(job, 0, [make_message(msisdn=str(n)) for n in range(2_000)])
    stages = store(
        job, 1, [make_message(msisdn="7"), make_message(MONDAY - WEEK, msisdn="8")]
    )
    assert values(job.result(), "msisdn", "attempts") == [("7", 2)]
    assert (
        count_shuffled_rows(stages) + sum(stage.outputRecords() for stage in stages)
        < 100
    )


def test_new_maximum_applies_only_to_updated_counts(open_alerts, store, monkeypatch):
    monkeypatch.setattr(skew, "_SCREEN_WORDS", 1)
    store(open_alerts(9), 0, [make_message(msisdn=str(n)) for n in range(1_000)])
    job = open_alerts(0)
    store(job, 1, [make_message(msisdn="7")])
    assert values(job.result(), "msisdn", "attempts") == [("7", 2)]


def test_replay_is_idempotent_after_crash_between_count_and_alert_writes(
    open_alerts, store, monkeypatch
):
    def simulate_crash(*_):
        raise RuntimeError("power cut")

    monkeypatch.setattr(
        "feetrace.streaming.alerts.MergedTable", partial(MergedTable, max_pieces=1)
    )
    failing_job = open_alerts(2)
    restarted_job = open_alerts(2)
    store(failing_job, 0, messages(2))
    monkeypatch.setattr(failing_job._alerts, "merge", simulate_crash)
    with pytest.raises(RuntimeError, match="power cut"):
        store(failing_job, 1, [make_message()])
    store(restarted_job, 1, [make_message()])
    assert values(restarted_job.result(), "attempts") == [3]


def test_alerts_avoid_extra_scan_to_count_batch(open_alerts, store, small_hot_keys):
    job = open_alerts(2)
    stages = store(job, 0, messages(2_000) + messages(3, msisdn="7"))
    assert values(job.result(), "attempts") == [3, 2_000]
    # One scan each for sampling, the hot key and the remaining keys.
    assert count_input_rows(stages) < 3 * 2_003 + 100


def test_alerts_handle_duplicates_nulls_and_batches_without_attempts(
    open_alerts, store
):
    job = open_alerts(2)
    null_keyword_row = make_message(service_identifier2=None)
    invalid_rows = [
        make_message(None),
        make_message(msisdn=None),
        make_message(gateway=None),
    ] * 3
    for batch_id, rows in enumerate([[], [null_keyword_row] * 2, invalid_rows]):
        store(job, batch_id, rows)
    assert values(job.result(), "attempts") == []
    store(job, 3, [make_message(service_identifier2="Unknown")])
    assert values(job.result(), "service_identifier2", "attempts") == [("Unknown", 3)]
