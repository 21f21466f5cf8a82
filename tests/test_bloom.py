from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pedalcover.operators.bloom import (
    FILTER_LIMIT_SETTING,
    BloomFilter,
    sparse_lookup_join,
)
from pedalcover.operators.crashes import (
    bike_collision_ids,
    bike_ids_in_scope,
    clean_crashes,
)
from pedalcover.plans.study import Study
from tests.building import NAN, make_df
from tests.comparing import assert_same_rows
from tests.metering import metered


@pytest.mark.parametrize("count", [0, 1, 3000, 300_000])
def test_filter_has_no_false_negatives_and_few_false_positives(spark, count):
    bloom_filter = BloomFilter.of(spark.range(count), F.col("id"), count)
    filtered_df = bloom_filter.keep(spark.range(-500_000, count), F.col("id"))
    true_positives, false_positives = filtered_df.agg(
        F.count_if(F.col("id") >= 0), F.count_if(F.col("id") < 0)
    ).first()
    assert true_positives == count and false_positives < 500_000 / 2000


def test_filter_respects_size_limit_without_false_negatives(spark, configure):
    configure(FILTER_LIMIT_SETTING, 8000)
    bloom_filter = BloomFilter.of(spark.range(100_000), F.col("id"), 100_000)
    assert bloom_filter.table.count() == 100
    assert bloom_filter.keep(spark.range(100_000), F.col("id")).count() == 100_000


def test_sparse_lookup_join_matches_null_safe_left_join(spark, either_join):
    fact_rows = (
        [(n, float(n)) for n in range(3000)]
        + [(7, 7.0)] * 1500
        + [(None, 1.0), (1, None), (2, NAN), (3, -0.0)]
    )
    lookup_rows = [
        (7, 7.0, "hot"),
        (None, 1.0, "null"),
        (2, NAN, "nan"),
        (3, 0.0, "zero"),
        (2**40, 1.0, "unmatched"),
    ]
    fact_df = make_df(spark, "a int, b double", fact_rows)
    lookup_df = make_df(spark, "a bigint, b double, value string", lookup_rows)
    expected_df = fact_df.join(
        lookup_df,
        fact_df.a.eqNullSafe(lookup_df.a) & fact_df.b.eqNullSafe(lookup_df.b),
        "left",
    )
    assert_same_rows(
        sparse_lookup_join(fact_df, lookup_df, ["a", "b"], ["value"]),
        expected_df.select(fact_df.a, fact_df.b, "value"),
    )


def test_vehicles_from_other_years_are_filtered_before_shuffle(
    spark, data_root, either_join
):
    crashes_df, vehicles_df = map(
        Study(spark, str(data_root / "sf0.01")).table, ("crashes", "crash_vehicles")
    )
    # Synthetic bicycle collisions from 1999, outside the study period.
    old_vehicles_df = spark.range(-200_000, 0).selectExpr(
        "id AS collision_id", "'Bike' AS vehicle_type"
    )
    old_crashes_df = old_vehicles_df.selectExpr(
        "collision_id",
        "'06/06/1999' AS crash_date",
        "40.7D AS latitude",
        "-74D AS longitude",
    )
    expected = clean_crashes(crashes_df, bike_collision_ids(vehicles_df)).collect()
    shuffled_row_counts = []
    for tables in (
        (crashes_df, vehicles_df),
        (
            crashes_df.unionByName(old_crashes_df, True),
            vehicles_df.union(old_vehicles_df),
        ),
    ):
        with metered(spark) as metrics:
            assert_same_rows(
                clean_crashes(tables[0], bike_ids_in_scope(*tables)), expected
            )
        shuffled_row_counts.append(metrics.rows_shuffled)
    assert shuffled_row_counts[1] - shuffled_row_counts[0] < 200_000 / 1000
