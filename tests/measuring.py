"""Collect input and shuffle metrics for Spark jobs from the session's stage statistics."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    rows_read: int = 0
    rows_shuffled: int = 0
    most_rows_in_a_task: int = 0


@contextmanager
def measuring(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Aggregate metrics for the jobs run inside the block. Metrics are populated on exit."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    metrics = ExecutionMetrics()
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(group_id)
    ]
    # Long sessions soon evict skipped stages from the status store. They ran no tasks, so omit them.
    for stage_id in filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    ):
        stage_data = store.lastStageAttempt(stage_id)
        metrics.rows_read += stage_data.inputRecords()
        metrics.rows_shuffled += stage_data.shuffleWriteRecords()
        tasks = store.taskList(stage_id, stage_data.attemptId(), stage_data.numTasks())
        for i in range(tasks.size()):
            row_count = (
                tasks.apply(i).taskMetrics().get().shuffleReadMetrics().recordsRead()
            )
            metrics.most_rows_in_a_task = max(metrics.most_rows_in_a_task, row_count)
