"""Helpers for inspecting the physical plans and input row counts of every query and write in a job."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def executed_plans(spark: SparkSession, job: Callable[[], object]) -> list[str]:
    """Run a job and return the formatted physical plan of each SQL execution it triggered."""

    def get_latest_executions(count: int) -> list:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .takeRight(count)
        )
        return [executions.apply(i) for i in range(executions.size())]

    spark.range(1).collect()
    baseline_id = get_latest_executions(1)[0].executionId()
    job()
    return [
        query.physicalPlanDescription()
        for query in get_latest_executions(
            get_latest_executions(1)[0].executionId() - baseline_id
        )
    ]


def rows_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return the total number of rows read by its scans."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = spark._jsc.sc().statusStore()
    stages = {
        stage
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        store.lastStageAttempt(stage).inputRecords()
        for stage in stages
        if tracker.getStageInfo(stage)
    )
