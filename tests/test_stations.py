from __future__ import annotations

import random

import pytest

from pedalcover.operators.stations import aggregate_dock_variants, build_start_docks
from tests.building import make_df, make_trip


def test_aggregate_dock_variants_uses_hash_aggregate_without_sort(spark, capsys):
    aggregate_dock_variants(make_df(spark, "trips", [make_trip()])).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "Sort" not in plan and "ObjectHash" not in plan


@pytest.mark.parametrize("opening", ["", "ride-", "a long shared opening "])
def test_dock_name_comes_from_trip_with_smallest_ride_id(spark, opening):
    rng = random.Random(40)

    def generate_ride_id():
        suffix = "".join(
            rng.choices("\x00AB\x7f\xe9\uffff\U0001f6b2", k=rng.randrange(5))
        )
        return rng.choice([None, opening + suffix, opening + suffix])

    def nulls_last_key(row):
        return [
            part
            for column in ("ride_id", "start_station_name")
            for part in (row[column] is None, row[column] or "")
        ]

    names = [None, "", "Elm", "elm", "Oak"]
    trips_by_dock = {
        dock: [
            make_trip(
                dock, ride_id=generate_ride_id(), start_station_name=rng.choice(names)
            )
            for _ in range(int(dock) % 6 + 1)
        ]
        for dock in map(str, range(400))
    }
    actual = build_start_docks(
        make_df(
            spark, "trips", [row for rows in trips_by_dock.values() for row in rows]
        )
    )
    expected = {
        dock: min(rows, key=nulls_last_key)["start_station_name"]
        for dock, rows in trips_by_dock.items()
    }
    assert dict(actual.select("start_station_id", "name").collect()) == expected
