"""Tests that write and shuffle volume scale with batch size, not with the size of stored state."""

from contextlib import contextmanager
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from feetrace.incremental.attempt_counts import AttemptCounts
from feetrace.incremental.delivery_status import DeliveryStatuses
from feetrace.sources.tables import open_tables
from feetrace.streaming.alerts import FailureStreaks
from feetrace.streaming.coverage import LiveCoverage
from feetrace.streaming.ingest import DistinctMessages
from feetrace.streaming.job import StreamJob
from tests.tables import make_account, make_message

STATE_ROWS = 20_000


@contextmanager
def rows_moved(spark):
    """Yield a list that is filled on exit with each stage's count of rows written or shuffled."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    row_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    yield row_counts
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    for job_id in tracker.getJobIdsForGroup(job_group):
        stages = map(
            status_store.lastStageAttempt,
            filter(tracker.getStageInfo, tracker.getJobInfo(job_id).stageIds),
        )
        row_counts += [
            stage.outputRecords() + stage.shuffleWriteRecords() for stage in stages
        ]


@pytest.mark.parametrize(
    "kind",
    [AttemptCounts, DeliveryStatuses, FailureStreaks, LiveCoverage, DistinctMessages],
)
def test_small_batch_writes_and_shuffles_few_rows(spark, tables, tmp_path, kind):
    accounts = [make_account(n, mphone=n) for n in range(STATE_ROWS)]
    source = open_tables(
        spark,
        tables(
            a_account=accounts, billing_transactions=[make_message(dnstatus="Failed")]
        ),
    )
    job = (
        kind(spark, tmp_path, source) if kind is LiveCoverage else kind(spark, tmp_path)
    )

    def process_batch(step, batch_id):
        ids = F.explode(
            F.sequence(F.lit(0).cast("long"), F.lit(STATE_ROWS - 1), F.lit(step))
        )
        batch_df = source["billing_transactions"].withColumn("trx_id", ids)
        batch_df = batch_df.withColumn("msisdn", F.col("trx_id").cast("string"))
        if isinstance(job, StreamJob):
            job.store(job.prepare(batch_df), {"stream": batch_id})
        else:
            job.merge(batch_df, batch_id)

    process_batch(step=1, batch_id=0)
    with rows_moved(spark) as row_counts:
        process_batch(step=STATE_ROWS // 10, batch_id=1)
    assert 10 <= sum(row_counts) < 300
