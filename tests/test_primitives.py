"""Test the distributed primitives against brute-force reference implementations."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import accumulate
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pedalcover.config import GROUND, MERCATOR
from pedalcover.operators import graph, staging
from pedalcover.operators.joins import lookup_join, with_group_aggregates
from pedalcover.operators.nearest import nearest_distances
from pedalcover.operators.proximity import TimeWindow, radius_join
from pedalcover.operators.quantiles import (
    GROUP_LIMIT_SETTING,
    Quantile,
    exact_quantiles,
    median,
    quartiles,
)
from pedalcover.operators.ranking import top_k, with_running_totals
from tests.building import INF, NAN, make_df, great_circle_m
from tests.comparing import assert_same_rows


def test_materialize_tracks_row_count_and_byte_size(spark):
    df = make_df(spark, "key int, text string", [(1, "x" * 1000), (2, None)])
    staged_df, metrics = staging.measure(df, top="max(key)")
    assert metrics == {"top": 2}
    assert staging.get_table_size(staged_df).rows == 2
    assert 1000 < staging.get_table_size(staged_df).bytes < 1100
    assert staging.materialize(staged_df) is staged_df


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        staging.shared_folder(cluster_session)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_lookup_join_matches_plain_join(spark, either_join, how, null_safe):
    keys = ["hot"] * 60 + [None] * 30 + [f"k{i}" for i in range(30)]
    facts = make_df(
        spark, "key string, n int", [(key, n % 3) for n, key in enumerate(keys)]
    ).repartition(5)
    lookup = make_df(
        spark,
        "id string, value int",
        [("hot", 1), (None, 2), ("k3", 3), ("k3", 4), ("other", 5)],
    )
    expected = facts.join(
        lookup,
        facts.key.eqNullSafe(lookup.id) if null_safe else facts.key == lookup.id,
        how,
    )
    assert_same_rows(
        lookup_join(facts, lookup, {"key": "id"}, ["value"], how, null_safe),
        expected.drop("id"),
    )


def test_lookup_join_spreads_duplicate_rows_across_partitions(
    spark, no_broadcast, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", 32)
    facts = spark.range(0, 96_000, numPartitions=32).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key"
    )
    joined_df = lookup_join(facts, spark.range(96_000), {"key": "id"})
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 96_000
    assert max(partition_sizes) < 96_000 / 3 / 3


def test_group_totals(spark, either_join):
    df = make_df(spark, "key string, n int", [("a", 1), ("a", 2), (None, 4), (None, 8)])
    actual = with_group_aggregates(
        with_group_aggregates(df, ["key"], part="sum(n)"), whole="sum(n)"
    )
    assert_same_rows(
        actual, [("a", 1, 3, 15), ("a", 2, 3, 15), (None, 4, 12, 15), (None, 8, 12, 15)]
    )


def test_quartiles_interpolate(spark):
    df = make_df(spark, "v double", [(1.0,), (2.0,), (3.0,), (10.0,), (None,)])
    assert exact_quantiles(df, [], quartiles("v")).first() == (1.75, 2.5, 4.75)


@pytest.mark.parametrize("by", [["key"], []])
@pytest.mark.parametrize("group_limit", [1_000_000, 0])
def test_exact_quantiles_match_numpy_regardless_of_group_limit(
    spark, configure, group_limit, by
):
    configure(GROUP_LIMIT_SETTING, group_limit)
    rng = random.Random(1)
    rows = [
        ("spread", rng.gauss(40, 1e-4), rng.random(), rng.randint(1, 3))
        for _ in range(12_000)
    ]
    rows += [(None, float(i), 1.0, 1) for i in range(1000)]
    rows += [("spike", rng.random(), 2.0, 1) for _ in range(900)] + [
        ("spike", 0.5, 3.0, 5000)
    ]
    rows += [("one", 7.0, None, 2), ("one", None, None, 9)]
    quantile_specs = {**quartiles("a"), "top": Quantile("a", 1.0), "other": median("b")}
    actual = exact_quantiles(
        make_df(spark, "key string, a double, b double, w bigint", rows),
        by,
        quantile_specs,
        "w",
        total="sum(w)",
    )

    def compute_expected(group):
        a = [a for _, a, _, w in group if a is not None for _ in range(w)]
        b = [b for _, _, b, w in group if b is not None for _ in range(w)]
        quantiles = [
            pytest.approx(value, rel=1e-14)
            for value in np.quantile(a, [0.25, 0.5, 0.75, 1])
        ]
        return (
            *quantiles,
            float(np.median(b)) if b else None,
            sum(row[3] for row in group),
        )

    groups = defaultdict(list)
    for row in rows:
        groups[row[: len(by)]].append(row)
    assert {row[: len(by)]: row[len(by) :] for row in actual.collect()} == {
        key: compute_expected(group) for key, group in groups.items()
    }


def test_exact_quantiles_keep_large_all_null_group(spark, configure):
    configure(GROUP_LIMIT_SETTING, 0)
    df = make_df(
        spark, "key string, v double", 500 * [("blank", None)] + [("short", 1.0)]
    )
    actual = exact_quantiles(df, ["key"], {"middle": median("v")}, n="count(*)")
    assert_same_rows(actual, [("blank", None, 500), ("short", 1.0, 1)])


def mercator_m(lat1, lng1, lat2, lng2):
    def project(lat, lng):
        return 6378137 * math.radians(lng), 6378137 * math.asinh(
            math.tan(math.radians(lat))
        )

    return math.dist(project(lat1, lng1), project(lat2, lng2))


def random_points(rng, count, lat, lng, spread=0.006):
    return [
        (
            lat + rng.uniform(-spread, spread),
            (lng + rng.uniform(-spread, spread) + 180) % 360 - 180,
        )
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    ("metric", "distance"), [(MERCATOR, mercator_m), (GROUND, great_circle_m)]
)
def test_radius_join_matches_brute_force_worldwide(
    spark, either_join, metric, distance
):
    rng = random.Random(2)
    centres = [
        (40.73, -73.99),
        (0.0, 0.0),
        (-33.9, 180.0),
        (89.99, 10.0),
        (-40.73, 106.01),
    ]
    points = [coord for centre in centres for coord in random_points(rng, 80, *centre)]
    sites = [
        coord for centre in centres for coord in random_points(rng, 15, *centre)
    ] + points[:2] * 2
    invalid_coords = [(None, 1.0), (NAN, NAN), (INF, 1.0)]

    def make_points_df(id_col, coords):
        rows = [(i, *coord) for i, coord in enumerate(coords + invalid_coords)]
        return make_df(spark, f"{id_col} int, latitude double, longitude double", rows)

    pairs = radius_join(
        make_points_df("point", points),
        make_points_df("site", sites),
        ["site"],
        250,
        metric,
    )
    expected = [
        (i, j, distance(*p, *s))
        for i, p in enumerate(points)
        for j, s in enumerate(sites)
    ]
    assert_same_rows(
        pairs.select("point", "site", "distance_m"),
        [pair for pair in expected if pair[2] <= 250],
    )


def test_time_window_is_inclusive_with_subsecond_precision(spark, either_join):
    event_time = datetime(2025, 3, 9, 2, 15)
    window = timedelta(minutes=30)
    offsets = [
        -window,
        window,
        timedelta(0),
        window + timedelta(microseconds=1),
        -window - timedelta(seconds=0.5),
    ]
    coord_schema = "latitude double, longitude double"
    point_rows = [
        (i, event_time + offset, 40.7, -74.0) for i, offset in enumerate(offsets)
    ]
    points = make_df(spark, f"n int, at timestamp_ntz, {coord_schema}", point_rows)
    sites = make_df(
        spark,
        f"happened timestamp_ntz, {coord_schema}",
        [(event_time, 40.7, -74.0), (None, 40.7, -74.0)],
    )
    pairs = radius_join(
        points, sites, ["happened"], 250, GROUND, TimeWindow("at", "happened", 1800)
    )
    assert sorted(row.n for row in pairs.collect()) == [0, 1, 2]


def test_nearest_distances_match_brute_force_on_skewed_keys(spark):
    rng = random.Random(3)
    points = [
        ("crowded", *p)
        for p in random_points(rng, 1500, 40.7, -74.0, 0.02)
        + random_points(rng, 5, -20, 180)
    ]
    points += [("quiet", *p) for p in random_points(rng, 20, 40.7, -74.0)] + [
        ("unclaimed", 1.0, 1.0)
    ]
    queries = [
        ("crowded", *p)
        for p in random_points(rng, 80, 40.7, -74.0, 0.05)
        + random_points(rng, 9, -20, 180, 30)
    ]
    queries += [
        points[0],
        ("quiet", 40.71, -74.0),
        ("quiet", 40.71, -74.0),
        ("untracked", 1.0, 1.0),
    ]
    actual = nearest_distances(
        make_df(spark, "key string, place_lat double, place_lng double", queries),
        make_df(
            spark, "key string, latitude double, longitude double", points + points[:50]
        ),
        "key",
    )
    expected = [
        (
            key,
            lat,
            lng,
            min(
                great_circle_m(lat, lng, *point[1:])
                for point in points
                if point[0] == key
            ),
        )
        for key, lat, lng in set(queries)
        if key != "untracked"
    ]
    assert_same_rows(actual, expected)


def test_running_totals_span_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(4)
    rows = [(f"s{i:03d}", rng.choice([0, 0, 1, 5, 9])) for i in range(300)]
    order_by = [F.desc("n"), F.asc("name")]
    actual = with_running_totals(
        make_df(spark, "name string, n bigint", rows), order_by, place="1", total="n"
    )
    ranked = sorted(rows, key=lambda row: (-row[1], row[0]))
    totals = accumulate(n for _, n in ranked)
    assert_same_rows(
        actual, [(*row, i + 1, next(totals)) for i, row in enumerate(ranked)]
    )


def test_top_k_ranks_at_most_k_rows(spark):
    df = make_df(spark, "n int", [(2,), (9,), (4,)])
    assert top_k(df, [F.desc("n")], 2).collect() == [(1, 9), (2, 4)]
    assert top_k(df, [F.desc("n")], 5).count() == 3


@settings(max_examples=6)
@given(
    st.lists(
        st.tuples(st.integers(0, 60), st.integers(0, 60)), min_size=25, max_size=50
    )
)
def test_connected_components_match_transitive_closure(spark, edges):
    reachable = {node: {node} for a, b in edges if a != b for node in (a, b)}
    for a, b in edges:
        merged = reachable.get(a, set()) | reachable.get(b, set())
        reachable.update(dict.fromkeys(merged, merged))
    actual = graph.connected_components(
        make_df(spark, "node int, neighbour int", edges)
    )
    assert_same_rows(
        actual, [(node, min(component)) for node, component in reachable.items()]
    )


def test_connected_components_converge_quickly_on_path_and_star_graphs(
    spark, monkeypatch
):
    stage_calls = Counter()
    monkeypatch.setattr(
        graph,
        "stage_table",
        lambda df: stage_calls.update("n") or staging.stage_table(df),
    )
    edges = [(n, n + 1) for n in range(1000)] + [(5000, 2000 + n) for n in range(1000)]
    actual = graph.connected_components(
        make_df(spark, "node int, neighbour int", edges)
    )
    assert dict(actual.groupBy("component").count().collect()) == {0: 1001, 2000: 1001}
    assert stage_calls["n"] <= 12
