"""Measure how much data a Spark job shuffles."""

import uuid

from twotrack.runtime import session_settings


def measure_shuffle_bytes(spark, job) -> int:
    """Run ``job`` with automatic broadcast joins disabled and return the shuffle write bytes across all stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        job()
    sc.setLocalProperty("spark.jobGroup.id", None)
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    stages = {
        stage
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job_id).stageIds
    }
    # In a long session, the status store evicts skipped stages (which wrote nothing) before any stage that ran.
    retained_stages = [stage for stage in stages if tracker.getStageInfo(stage)]
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage).shuffleWriteBytes()
        for stage in retained_stages
    )
