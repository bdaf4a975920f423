"""Helpers for collecting Spark stage metrics for a block of code."""

from contextlib import contextmanager


@contextmanager
def stages_run(spark):
    """Yield a list that is filled on exit with each stage's metrics, including streaming stages."""
    sc, stages = spark.sparkContext, []
    jvm_sc = sc._jsc.sc()
    first_stage_id = jvm_sc.dagScheduler().nextStageId()
    yield stages
    jvm_sc.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, jvm_sc.dagScheduler().nextStageId())
    tracked_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
    stages += map(jvm_sc.statusStore().lastStageAttempt, tracked_ids)


def count_shuffled_rows(stages):
    return sum(stage.shuffleWriteRecords() for stage in stages)


def count_input_rows(stages):
    return sum(stage.inputRecords() for stage in stages)
