"""Queries that train a model on historical data and return its predictions on a holdout set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalcover.ml import ride_models
from pedalcover.ml.classifiers import BOOSTED, LOGISTIC
from pedalcover.ml.explanations import explain
from pedalcover.ml.features import PROXIMITY_FEATURES
from pedalcover.ml.station_hours import train_station_hours
from pedalcover.ml.tariff import train_tariff
from pedalcover.operators.staging import new_scratch_folder
from pedalcover.plans.study import Study
from pedalcover.sources.store import Snapshot


def proximity_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a nearby bicycle crash for each holdout ride with logistic regression."""
    return _read_predictions(
        _train_proximity_model(spark, data_dir, LOGISTIC), "accident_proximal"
    )


def proximity_boosted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a nearby bicycle crash for each holdout ride with boosted trees."""
    return _read_predictions(
        _train_proximity_model(spark, data_dir, BOOSTED), "accident_proximal"
    )


def proximity_model_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each holdout ride's boosted-tree score into a base value and feature contributions."""
    snapshot = _train_proximity_model(spark, data_dir, BOOSTED)
    return explain(snapshot, snapshot.read("predictions")).select(
        "ride_id",
        "started_at",
        "probability",
        "base_value",
        *(f"{feature}_effect" for feature in PROXIMITY_FEATURES),
        "clipping_effect",
        "top_feature",
    )


def station_time_crash_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each station-hour's share of the study year's bicycle crashes from earlier years."""
    inputs = Study(spark, data_dir).together("stations", "bike_history")
    return train_station_hours(
        *inputs, new_scratch_folder(spark, "station-hours")
    ).read("predictions")


def claim_model_vs_formula(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted paid-claim probability and the formula premium for insured holdout rides."""
    inputs = Study(spark, data_dir).together(
        "priced_trips", "ride_outcomes", "weather_hours"
    )
    snapshot = ride_models.train_claim_model(
        *inputs, new_scratch_folder(spark, "claims")
    )
    return _read_predictions(snapshot, "has_paid_claim")


def fit_tariff_from_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly fit station, hour, weekday, rider and bike multipliers to the pilot's paid claims."""
    inputs = Study(spark, data_dir).together("priced_trips", "ride_outcomes")
    return train_tariff(*inputs, new_scratch_folder(spark, "tariff")).read("tariff")


def _train_proximity_model(spark: SparkSession, data_dir: str, kind: str) -> Snapshot:
    inputs = Study(spark, data_dir).together("priced_trips", "stations", "bike_history")
    return ride_models.train_proximity_model(
        *inputs, new_scratch_folder(spark, kind), kind
    )


def _read_predictions(snapshot: Snapshot, label_col: str) -> DataFrame:
    return snapshot.read("predictions").select(
        *ride_models.PREDICTION_COLUMNS, label_col, "probability"
    )
