from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pedalcover.llm.exact_dedup import mark_exact_duplicates
from pedalcover.llm.simhash import mark_near_duplicates


@pytest.mark.parametrize("mark", [mark_exact_duplicates, mark_near_duplicates])
def test_skewed_duplicates_are_distributed_across_partitions_and_kept_once(
    spark, configure, either_join, mark
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs = spark.range(0, 1200, 1, 8).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id",
        "if(id % 3 = 0, 'filed again and again', sha1(string(id))) AS text",
    )
    marked = mark(docs).withColumn("task", F.spark_partition_id()).toPandas()
    duplicates = marked[marked.doc_id.isna()]
    assert (len(marked), marked.kept.sum()) == (1200, 801)
    assert (len(duplicates), duplicates.kept.sum()) == (400, 1)
    assert duplicates.task.value_counts().max() <= 200
