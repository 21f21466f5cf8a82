"""Tests for the ML models: holdout accuracy and absence of data leakage."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import functions as F

from pedalcover.ml import ride_models
from pedalcover.ml.classifiers import BOOSTED, LOGISTIC
from pedalcover.ml.explanations import explain
from pedalcover.ml.features import PROXIMITY_FEATURES
from pedalcover.ml.station_hours import predict_station_hours
from pedalcover.ml.transfer import CityData, adapt_model
from pedalcover.operators.crashes import with_crash_timestamp
from pedalcover.operators.pilot import ride_outcomes
from pedalcover.plans.study import Study
from pedalcover.sources.store import TableStore
from tests.building import add_file, make_bike_crash, make_df, make_trip
from tests.comparing import assert_same_rows, run_sql

HOLDOUT_FILTER = "started_at >= '2025-10-01'"


@pytest.fixture(scope="module")
def large(spark, data_root):
    return Study(spark, str(data_root / "sf0.1"))


@pytest.fixture(scope="module")
def small(spark, data_root):
    return Study(spark, str(data_root / "sf0.01"))


def train(study, output_dir, kind, history=None, **options):
    history = study.bike_history if history is None else history
    return ride_models.train_proximity_model(
        study.priced_trips, study.stations, history, str(output_dir), kind, **options
    )


@pytest.fixture(scope="module")
def trained(large, tmp_path_factory):
    return {
        kind: train(large, tmp_path_factory.mktemp(kind), kind)
        for kind in (LOGISTIC, BOOSTED)
    }


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2)
        / positives
        / (labels == 0).sum()
    )


def assert_predictive(snapshot, label_col):
    rides = (
        snapshot.read("predictions")
        .select("probability", "premium_usd", label_col)
        .toPandas()
    )
    assert rides.probability.between(0, 1).all()
    assert 0.7 < rides.probability.mean() / rides[label_col].mean() < 1.4
    assert area_under_roc(rides.probability, rides[label_col]) > 0.64
    assert snapshot.figures["model_auc"] == pytest.approx(
        area_under_roc(rides.probability, rides[label_col]), abs=1e-3
    )
    assert snapshot.figures["formula_auc"] == pytest.approx(
        area_under_roc(rides.premium_usd, rides[label_col])
    )

    deciles = snapshot.read("calibration").orderBy("decile").toPandas()
    assert deciles.ride_count.sum() == len(rides)
    assert deciles.mean_probability.is_monotonic_increasing
    assert deciles.observed_rate.iloc[-1] > 2 * deciles.observed_rate.iloc[0]


@pytest.mark.parametrize("kind", [LOGISTIC, BOOSTED])
def test_proximity_models_are_predictive_and_calibrated_on_holdout(trained, kind):
    assert_predictive(trained[kind], "accident_proximal")


@pytest.mark.parametrize("kind", [LOGISTIC, BOOSTED])
def test_saved_model_scores_rides_using_only_start_features(
    spark, large, trained, kind
):
    ride_starts_df = large.priced_trips.where(HOLDOUT_FILTER).select(
        "ride_id", "started_at", "start_station_id", "member_casual", "rideable_type"
    )
    scored_df = ride_models.score_rides(
        TableStore(spark, trained[kind].folder).latest(), ride_starts_df
    )
    assert_same_rows(
        scored_df.select("ride_id", "probability"),
        trained[kind].read("predictions").select("ride_id", "probability"),
    )


def test_post_cutoff_crashes_change_labels_but_not_probabilities(small, tmp_path):
    full_predictions = train(small, tmp_path / "full", LOGISTIC).read("predictions")
    columns = ["ride_id", "started_at", "premium_usd", "accident_proximal"]
    expected = (
        run_sql("labelled_trips", small.data_dir)
        .filter(HOLDOUT_FILTER)
        .select(", ".join(columns))
    )
    assert_same_rows(full_predictions.select(columns), expected.fetchall())

    truncated_history = small.bike_history.where("crash_dt < '2025-10-01'")
    truncated_predictions = train(
        small, tmp_path / "blind", LOGISTIC, truncated_history
    ).read("predictions")
    assert (
        truncated_predictions.where("accident_proximal = 1").count()
        < full_predictions.where("accident_proximal = 1").count()
    )
    assert_same_rows(
        truncated_predictions.select("ride_id", "probability"),
        full_predictions.select("ride_id", "probability"),
    )


def test_crash_just_after_cutoff_does_not_leak_into_training_labels(spark, tmp_path):
    add_file(
        tmp_path,
        "trips",
        [make_trip(at="2025-09-30 23:55:00"), make_trip(at="2025-10-01 00:00:00")],
    )
    add_file(tmp_path, "crashes", [make_bike_crash("A", "10/01/2025", "0:00")])
    add_file(tmp_path, "crash_vehicles", [])
    snapshot = train(Study(spark, str(tmp_path)), tmp_path / "model", LOGISTIC)
    single_negative_prior = 0.5 / 2
    assert snapshot.read("predictions").select(
        "accident_proximal", "probability"
    ).collect() == [(1, single_negative_prior)]


def test_model_is_constant_for_single_class_or_empty_training_set(small, tmp_path):
    single_class_model = train(
        small, tmp_path / "a", BOOSTED, small.bike_history.where("false")
    )
    no_data_model = train(small, tmp_path / "b", LOGISTIC, cutoff=date(2020, 1, 1))
    for snapshot, max_probability in (
        (single_class_model, 0.001),
        (no_data_model, 0.5),
    ):
        (prediction,) = (
            snapshot.read("predictions").select("probability").distinct().collect()
        )
        assert 0 < prediction.probability <= max_probability
    explanation = explain(
        single_class_model, single_class_model.read("predictions")
    ).first()
    assert explanation.base_value == explanation.probability


def test_feature_effects_match_shapley_values_and_are_additive(spark, trained):
    snapshot = trained[BOOSTED]
    explanations = (
        explain(snapshot, snapshot.read("predictions")).drop("started_at").toPandas()
    )
    effect_cols = [f"{name}_effect" for name in PROXIMITY_FEATURES]
    assert len(explanations) == snapshot.figures["held_out_rides"]
    unclipped = explanations[explanations.probability > 1e-6]
    assert (
        unclipped.base_value
        + unclipped[effect_cols].sum(axis=1)
        - unclipped.probability
    ).abs().max() < 1e-12
    assert (
        explanations[effect_cols].abs().idxmax(axis=1)
        == explanations.top_feature + "_effect"
    ).all()

    path = f"{snapshot.folder}/{snapshot.figures['model']['path']}"
    weights = GBTRegressionModel.load(path).treeWeights
    nodes = {
        (row.treeID, row.nodeData.id): row.nodeData
        for row in spark.read.parquet(f"{path}/data").collect()
    }

    def expected_value(ride, subset, tree, node_id=0):
        node = nodes[tree, node_id]
        if node.leftChild < 0:
            return node.prediction
        children = (node.leftChild, node.rightChild)
        feature = PROXIMITY_FEATURES[node.split.featureIndex]
        if feature in subset:
            return expected_value(
                ride,
                subset,
                tree,
                children[ride[feature] > node.split.leftCategoriesOrThreshold[0]],
            )
        total = sum(
            nodes[tree, child].impurityStats[0]
            * expected_value(ride, subset, tree, child)
            for child in children
        )
        return total / node.impurityStats[0]

    num_features = len(PROXIMITY_FEATURES)
    subsets = [
        frozenset(subset)
        for size in range(num_features + 1)
        for subset in combinations(PROXIMITY_FEATURES, size)
    ]
    for ride in explanations.sample(4, random_state=1).to_dict("records"):
        subset_values = {
            s: sum(w * expected_value(ride, s, tree) for tree, w in enumerate(weights))
            for s in subsets
        }
        for name in PROXIMITY_FEATURES:
            contributions = [
                (subset_values[s | {name}] - subset_values[s])
                / math.comb(num_features - 1, len(s))
                for s in subsets
                if name not in s
            ]
            assert ride[f"{name}_effect"] == pytest.approx(
                sum(contributions) / num_features, abs=1e-12
            )

    with pytest.raises(ValueError, match="boosted"):
        explain(trained[LOGISTIC], snapshot.read("predictions"))


def test_claim_model_outperforms_formula_on_holdout(large, tmp_path):
    outcomes = ride_outcomes(large.table("ride_policies"), large.table("ride_claims"))
    snapshot = ride_models.train_claim_model(
        large.priced_trips, outcomes, large.weather_hours, str(tmp_path)
    )
    assert_predictive(snapshot, "has_paid_claim")
    assert snapshot.figures["better"] == "model"


def test_joining_policies_and_claims_does_not_duplicate_rides(spark):
    policies = [
        {"policy_id": n, "ride_id": ride}
        for n, ride in [(1, "a"), (1, "a"), (2, "a"), (3, "b"), (4, None)]
    ]
    claims = [
        (2, "paid"),
        (2, "paid"),
        (1, "denied"),
        (3, "Paid"),
        (3, None),
        (3, "open"),
        (4, "paid"),
        (9, "paid"),
    ]
    claims = [
        {"policy_id": policy, "claim_status": status, "payout_cents": 100}
        for policy, status in claims
    ]
    outcomes = ride_outcomes(
        make_df(spark, "ride_policies", 2 * policies),
        make_df(spark, "ride_claims", claims),
    )
    assert_same_rows(outcomes, [("a", 1, 200, 0), ("b", 0, 0, 1)])


def test_station_hour_model_outperforms_baseline_without_leakage(large):
    predictions, metrics = predict_station_hours(large.stations, large.bike_history)
    station_hours = predictions.toPandas()
    assert len(station_hours) == 24 * large.stations.count()
    assert station_hours.predicted_share.min() > 0
    assert station_hours.predicted_share.sum() == pytest.approx(1, abs=1e-9)

    def sum_past_crashes_by(key):
        return station_hours.groupby(key).past_crashes.transform("sum")

    baseline = (sum_past_crashes_by("station_id") + 2) * (
        sum_past_crashes_by("hour_of_day") + 1
    )
    for name, shares in (
        ("model", station_hours.predicted_share),
        ("baseline", baseline / baseline.sum()),
    ):
        assert metrics[f"{name}_quality"] == pytest.approx(
            np.average(np.log(shares), weights=station_hours.observed_crashes)
        )
    assert metrics["model_quality"] > metrics["baseline_quality"]

    truncated_predictions, _ = predict_station_hours(
        large.stations, large.bike_history.where(F.year("crash_dt") < 2025)
    )
    assert_same_rows(
        truncated_predictions.drop("observed_crashes"),
        predictions.drop("observed_crashes"),
    )


def test_transferred_model_outperforms_short_history_baseline(spark):
    """Use two synthetic cities in which a station's crash rate increases with its departures."""
    rng = random.Random(9)
    np_rng = np.random.default_rng(9)

    def make_city(lat, lng, years):
        rides, crashes, rates = [], [], defaultdict(float)
        for i in range(80):
            station_id, coords = f"S{i}", (lat + i // 9 * 0.01, lng + i % 9 * 0.02)
            departures = rng.choice([2, 5, 10, 30, 60])
            rates[station_id] = departures / 3 * rng.lognormvariate(0, 0.2)
            rides += [
                make_trip(station_id, "S0", start_lat=coords[0], start_lng=coords[1])
                for _ in range(departures)
            ]
            crashes += [
                make_bike_crash(latitude=coords[0], longitude=coords[1])
                for _ in range(np_rng.poisson(years * rates[station_id]))
            ]
        return (
            CityData(
                make_df(spark, "trips", rides),
                with_crash_timestamp(make_df(spark, "crashes", crashes)),
            ),
            rates,
        )

    source_city, _ = make_city(40.7, -74.0, years=2)
    target_city, true_rates = make_city(52.5, 13.4, years=0.08)
    model = adapt_model(source_city, target_city)
    stations = model.stations.collect()

    def log_likelihood(predicted):
        total = sum(predicted.values())
        return sum(
            rate * math.log(predicted[station_id] / total)
            for station_id, rate in true_rates.items()
        )

    adapted_score = log_likelihood(
        {row.station_id: row.expected_crashes for row in stations}
    )
    for smoothing in (0.1, 0.5, 2, 1000):
        assert adapted_score > log_likelihood(
            {row.station_id: row.observed_crashes + smoothing for row in stations}
        )
    premiums = Counter(
        row.premium_usd for row in model.price(target_city.trips).collect()
    )
    assert premiums.total() == target_city.trips.count()
    assert (min(premiums), max(premiums)) == (0.5, 2.0)
