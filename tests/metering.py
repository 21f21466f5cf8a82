"""Context managers for tracking Spark input and shuffle row counts and leftover scratch folders."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession


@dataclass
class WorkMetrics:
    rows_read_by_stage: list[int] = field(default_factory=list)
    rows_shuffled: int = 0


@contextmanager
def metered(spark: SparkSession) -> Iterator[WorkMetrics]:
    """Collect metrics for all Spark jobs started in the block. The yielded object is populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = WorkMetrics()
    sc.setJobGroup(job_group, "metered")
    try:
        yield metrics
    finally:
        sc._jsc.clearJobGroup()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Spark may already have evicted skipped stages from the status store.
    for stage_id in filter(tracker.getStageInfo, stage_ids):
        stage_data = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.rows_read_by_stage.append(stage_data.inputRecords())
        metrics.rows_shuffled += stage_data.shuffleWriteRecords()


@contextmanager
def new_folders(shared: str) -> Iterator[list[str]]:
    """Collect the sorted labels of scratch folders left by the block. The yielded list is populated on exit."""
    existing_folders = set(os.listdir(shared))
    labels = []
    yield labels
    labels += sorted(
        name.rpartition("-")[0] for name in set(os.listdir(shared)) - existing_folders
    )
