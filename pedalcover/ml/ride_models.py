"""Ride-level risk models, each evaluated against the pricing formula on held-out rides.

Each job saves its model, held-out `predictions` and `calibration` to a single store, and
reports the ROC AUC of both the model and the formula premium.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcover.config import Proximity
from pedalcover.ml import classifiers, features
from pedalcover.ml.classifiers import HOLDOUT_START_DATE, LOGISTIC, before
from pedalcover.operators.joins import lookup_join
from pedalcover.operators.labels import with_nearby_crashes
from pedalcover.operators.multipliers import with_weather
from pedalcover.operators.staging import stage_table
from pedalcover.operators.trips import route_counts, with_start_parts
from pedalcover.sources.store import Snapshot, TableStore

PREDICTION_COLUMNS = ("ride_id", "started_at", "premium_usd")

_FEATURE_TABLES = ("station_features", "hour_features", "season_features")

_CLAIM_FEATURES = {
    "station_factor": "log1p(10 * greatest(start_station_risk_score, 0D))",
    "time_factor": "log1p(10 * temporal_multiplier)",
    "rider_factor": "log1p(10 * greatest(rider_multiplier, 0D))",
    "wet": "double(is_wet IS TRUE)",
    "freezing": "double(is_freezing IS TRUE)",
}


def train_proximity_model(
    priced: DataFrame,
    stations: DataFrame,
    bike_crashes: DataFrame,
    folder: str,
    kind: str = LOGISTIC,
    cutoff: date = HOLDOUT_START_DATE,
    proximity: Proximity = Proximity(),
) -> Snapshot:
    """Train a model of the probability that a bicycle crash occurs near a ride.

    `bike_crashes` covers all years; labels come from crashes in the cutoff year. To prevent data
    leakage, crashes on or after the cutoff are excluded from features and training labels, even for
    rides that run past midnight.
    """
    labelled_rides = with_nearby_crashes(
        priced.filter("started_at IS NOT NULL"),
        bike_crashes.filter(F.year("crash_dt") == cutoff.year),
        proximity,
        only_if=f"{before('crash_dt', cutoff)} OR NOT {before('started_at', cutoff)}",
    )
    rides = stage_table(
        labelled_rides.select(
            *PREDICTION_COLUMNS,
            "start_station_id",
            "end_station_id",
            "member_casual",
            "rideable_type",
            "accident_proximal",
        )
    )
    is_training = F.expr(before("started_at", cutoff))
    routes = route_counts(rides.filter(is_training))
    feature_builders = (
        lambda crashes: features.station_features(
            stations, crashes, routes, cutoff, proximity
        ),
        features.hour_features,
        lambda crashes: features.season_features(crashes, cutoff),
    )
    with TableStore(priced.sparkSession, folder).commit() as snapshot:
        known_crashes = bike_crashes.filter(before("crash_dt", cutoff))
        snapshot.derive(
            known_crashes, dict(zip(_FEATURE_TABLES, feature_builders, strict=True))
        )
        rides_with_features = _with_saved_features(snapshot, rides, cutoff)
        classifiers.fit(
            snapshot,
            kind,
            rides_with_features.filter(is_training),
            features.PROXIMITY_FEATURES,
            "accident_proximal",
        )
        snapshot.figures["cutoff"] = cutoff.isoformat()
        holdout_rides = rides_with_features.filter(~is_training).select(
            *PREDICTION_COLUMNS, "accident_proximal", *features.PROXIMITY_FEATURES
        )
        classifiers.evaluate(
            snapshot,
            classifiers.with_probability(snapshot, holdout_rides),
            "accident_proximal",
        )
    return snapshot


def score_rides(snapshot: Snapshot, trips: DataFrame) -> DataFrame:
    """Apply a saved proximity model to trips with a known station and a valid start time."""
    cutoff = date.fromisoformat(snapshot.figures["cutoff"])
    return classifiers.with_probability(
        snapshot, _with_saved_features(snapshot, trips, cutoff)
    )


def train_claim_model(
    priced: DataFrame,
    outcomes: DataFrame,
    hourly_weather: DataFrame,
    folder: str,
    cutoff: date = HOLDOUT_START_DATE,
) -> Snapshot:
    """Train a model of the probability that an insured ride has a paid claim, using the pilot's ride_outcomes.

    The formula's factors are log-scaled so the model can reproduce or adjust their product.
    """
    insured_rides = lookup_join(
        priced.filter("started_at IS NOT NULL"),
        outcomes,
        ["ride_id"],
        ["has_paid_claim"],
    )
    feature_columns = {
        name: F.expr(f"round({sql}, 2)") for name, sql in _CLAIM_FEATURES.items()
    }
    feature_columns["is_electric"] = features.ride_features()["is_electric"]
    rides = stage_table(
        with_weather(insured_rides, hourly_weather, cutoff.year)
        .withColumns(feature_columns)
        .select(*PREDICTION_COLUMNS, "has_paid_claim", *feature_columns)
    )
    is_training = F.expr(before("started_at", cutoff))
    with TableStore(priced.sparkSession, folder).commit() as snapshot:
        classifiers.fit(
            snapshot,
            LOGISTIC,
            rides.filter(is_training),
            list(feature_columns),
            "has_paid_claim",
        )
        predictions = classifiers.with_probability(snapshot, rides.filter(~is_training))
        classifiers.evaluate(snapshot, predictions, "has_paid_claim")
    return snapshot


def _with_saved_features(
    snapshot: Snapshot, rides: DataFrame, cutoff: date
) -> DataFrame:
    feature_tables = map(snapshot.read, _FEATURE_TABLES)
    return features.with_proximity_features(
        with_start_parts(rides), *feature_tables, cutoff
    )
