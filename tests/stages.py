"""Collect metrics for the Spark stages run during a test, including checkpoint jobs."""

from contextlib import contextmanager
from typing import NamedTuple


class StageMetrics(NamedTuple):
    tasks: int
    input_rows: int
    shuffled_rows: int


@contextmanager
def watch_stages(spark):
    """Yield a list that is populated on exit with metrics for the stages run in the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    stages = []
    first_job_id = jvm_context.dagScheduler().nextJobId()
    yield stages
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, jvm_context.dagScheduler().nextJobId())
    )
    for stage_id in sorted(
        {stage_id for job in jobs if job for stage_id in job.stageIds}
    ):
        # When the status store is full, Spark evicts skipped stages before executed ones.
        if tracker.getStageInfo(stage_id) is None:
            continue
        attempt = jvm_context.statusStore().lastStageAttempt(stage_id)
        stages.append(
            StageMetrics(
                attempt.numCompleteTasks(),
                attempt.inputRecords(),
                attempt.shuffleWriteRecords(),
            )
        )
