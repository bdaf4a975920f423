"""Tests for the streaming jobs, covering late data, restarts and replayed micro-batches."""

from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from feetrace.storage.tables import MergedTable
from feetrace.streaming.alerts import FailureStreaks, OverbillingAlerts
from feetrace.streaming.connections import DeliveryMonitor, GatewaySilences
from feetrace.streaming.coverage import LiveCoverage
from feetrace.streaming.ingest import DistinctMessages, LiveAttemptCounts
from feetrace.streaming.job import read_messages
from tests.compare import values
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
    write_table,
)


@pytest.fixture
def feeder(spark, tmp_path):
    """Return a factory for functions that feed one input file to a job and return its result.

    Each feed runs a new job instance. With `crash`, an instance first fails after storing the
    batch but before Spark commits it to the checkpoint, so the next instance replays the batch.
    """
    input_dir, file_ids = tmp_path / "inbox", count()
    input_dir.mkdir()

    def make_feeder(job_class, *job_args):
        class CrashingJob(job_class):
            def store(self, rows, batch):
                super().store(rows, batch)
                raise RuntimeError("power cut")

        def run(job):
            job.start(read_messages(spark, input_dir)).awaitTermination()
            return job.result()

        def feed(rows, crash=False):
            write_table(
                input_dir / f"{next(file_ids)}.parquet", "billing_transactions", rows
            )
            if crash:
                with pytest.raises(StreamingQueryException, match="power cut"):
                    run(CrashingJob(spark, tmp_path / "job", *job_args))
            return run(job_class(spark, tmp_path / "job", *job_args))

        return feed

    return make_feeder


def test_deduplicates_messages_regardless_of_lateness(feeder):
    feed = feeder(DistinctMessages)
    first = make_message(trx_id=1)
    undated = make_message(None, trx_id=2, dnstatus=None)
    feed([first, first, undated])
    reloaded = [row | {"loaded_at": MONDAY + 50 * WEEK} for row in (first, undated)]
    stored_df = feed([*reloaded, first | {"dnstatus": "Failed"}], crash=True)
    assert values(stored_df, "trx_id", "dnstatus") == [
        (1, "Delivered"),
        (1, "Failed"),
        (2, None),
    ]


def test_attempt_counts_include_rows_arriving_a_year_late(feeder):
    feed = feeder(LiveAttemptCounts)
    last_year = MONDAY - 52 * WEEK
    feed([make_message(last_year), make_message(MONDAY)])
    counts_df = feed(
        [*messages(2, last_year + DAY, dnstatus="Failed"), make_message(None)],
        crash=True,
    )
    assert values(
        counts_df, "week_start", "total_transactions", "delivered_transactions"
    ) == [
        (last_year.date(), 3, 1),
        (MONDAY.date(), 1, 1),
    ]


def test_single_run_processes_multiple_micro_batches(spark, tmp_path):
    for file_id in range(3):
        write_table(
            tmp_path / f"{file_id}.parquet", "billing_transactions", [make_message()]
        )
    job = LiveAttemptCounts(spark, tmp_path / "_job")
    query = job.start(read_messages(spark, tmp_path, files_per_batch=1))
    query.awaitTermination()
    assert query.lastProgress.batchId == 2
    assert values(job.result(), "total_transactions") == [3]


def test_message_is_counted_in_four_sliding_windows(feeder):
    feed = feeder(DeliveryMonitor)
    feed([make_message(MONDAY, gateway=None)])
    metrics_df = feed(
        [make_message(MONDAY - SECOND, gateway=None, dnstatus="Failed")], crash=True
    )
    assert values(metrics_df, "period_start", "attempts", "delivery_rate") == [
        (MONDAY - 24 * HOUR, 1, 0.0),
        *((MONDAY - hours * HOUR, 2, 0.5) for hours in (18, 12, 6)),
        (MONDAY, 1, 1.0),
    ]


def test_late_rows_shorten_then_remove_gateway_silence(feeder):
    feed = feeder(GatewaySilences)

    def feed_and_get_silences(*hours, crash=False):
        silences_df = feed(
            [make_message(MONDAY + hour * HOUR) for hour in hours], crash
        )
        return values(silences_df, "silent_from", "seconds")

    assert feed_and_get_silences(0, 1, 31) == [(MONDAY + HOUR, 30 * 3600)]
    assert feed_and_get_silences(13, crash=True) == [(MONDAY + 13 * HOUR, 18 * 3600)]
    assert feed_and_get_silences(19) == []


def test_unbilled_user_count_decreases_as_attempts_arrive(feeder, tables):
    accounts = [
        make_account(1),
        make_account(2),
        make_account(3, mphone=101),
        make_account(4, mphone=None),
    ]
    feed = feeder(LiveCoverage, tables(a_account=accounts))
    columns = ["active_users", "billed_users", "unbilled_users", "credited_attempts"]

    assert values(feed([make_message(MONDAY - SECOND)]), *columns) == [(4, 0, 4, 0)]
    assert values(feed(messages(2), crash=True), *columns) == [(4, 2, 2, 4)]
    assert values(feed([make_message(), make_message(msisdn="101")]), *columns) == [
        (4, 3, 1, 7)
    ]


def test_overbilling_alert_is_upserted_once_maximum_is_exceeded(feeder, tables):
    rules = [
        make_rule(1, maximum="9", gateway="GW"),
        make_rule(2, maximum=" 2 ", operator_code="OP"),
    ]
    feed = feeder(OverbillingAlerts, tables(rule_sheet=rules))
    columns = ["attempts", "rule_order", "maximum"]

    assert values(feed([*messages(2), *messages(5, country_code="BE")]), *columns) == []
    assert values(
        feed([make_message(), make_message(MONDAY + WEEK)], crash=True), *columns
    ) == [(3, 2, 2.0)]
    assert values(feed([make_message()]), *columns) == [(4, 2, 2.0)]


def test_late_delivered_attempts_shorten_then_remove_failure_streak(
    feeder, monkeypatch
):
    monkeypatch.setattr(
        "feetrace.streaming.alerts.MergedTable", partial(MergedTable, max_pieces=2)
    )
    feed = feeder(FailureStreaks)
    columns = ["failures", "last_delivered_at", "first_failed_at"]

    def make_attempt(day, **overrides):
        return make_message(MONDAY + day * DAY, service_identifier2=None, **overrides)

    failures = [make_attempt(day, dnstatus="Failed") for day in range(7)]
    assert values(feed(failures, crash=True), *columns) == [(7, None, MONDAY)]
    shortened_streak = [(5, MONDAY + DAY, MONDAY + 2 * DAY)]
    assert (
        values(feed([make_attempt(1), make_attempt(-9, dnstatus=None)]), *columns)
        == shortened_streak
    )
    assert (
        values(feed([make_attempt(6, country_code="BE")]), *columns) == shortened_streak
    )
    assert values(feed([make_attempt(2)]), *columns) == []
    compacted_df = feed([make_attempt(9, dnstatus="Expired")])
    assert values(compacted_df, *columns) == [(5, MONDAY + 2 * DAY, MONDAY + 3 * DAY)]


def test_failure_streaks_handle_duplicates_nulls_and_empty_batches(feeder):
    feed = feeder(FailureStreaks)
    failed_row = make_message(service_identifier2=None, dnstatus=None)
    invalid_rows = [
        failed_row | {name: None} for name in ("ts", "msisdn", "country_code", "tariff")
    ] * 5
    for rows in ([], [failed_row] * 4, invalid_rows):
        assert values(feed(rows), "failures") == []
    assert values(feed([failed_row]), "service_identifier2", "failures") == [(None, 5)]
