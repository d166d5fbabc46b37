"""Collect job and stage metrics for a block of code from Spark's status store."""

import uuid
from contextlib import contextmanager
from types import SimpleNamespace


@contextmanager
def measured(spark):
    """Yield metrics that are populated when the block exits: `jobs`, `rows_read`, `rows_written`,
    `bytes_moved` (shuffle write plus output bytes) and `rows_per_task` (the highest average number
    of shuffle records read per task in any stage)."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = SimpleNamespace()
    sc.setJobGroup(job_group, "measured by a test")
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(job_group)
    ]
    # Spark evicts skipped stages early in long sessions. They did no work, so they can be ignored.
    retained_stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    stages = [
        status_store.lastStageAttempt(stage_id) for stage_id in retained_stage_ids
    ]
    metrics.jobs = len(jobs)
    metrics.rows_read = sum(stage.inputRecords() for stage in stages)
    metrics.rows_written = sum(stage.outputRecords() for stage in stages)
    metrics.bytes_moved = sum(
        stage.shuffleWriteBytes() + stage.outputBytes() for stage in stages
    )
    avg_rows_per_task = (
        stage.shuffleReadRecords() / (stage.numTasks() or 1) for stage in stages
    )
    metrics.rows_per_task = max(avg_rows_per_task, default=0)
