"""Test helpers for collecting shuffle write metrics from Spark jobs."""

import uuid
from typing import NamedTuple


class ShuffleMetrics(NamedTuple):
    n_rows: int
    n_bytes: int


def measure_shuffles(spark, action):
    """Call `action` and return the `ShuffleMetrics` for each stage it ran."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    attempts = map(status_store.lastStageAttempt, stage_ids)
    return [
        ShuffleMetrics(attempt.shuffleWriteRecords(), attempt.shuffleWriteBytes())
        for attempt in attempts
    ]
