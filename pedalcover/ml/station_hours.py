"""A joint model of station and hour risk, trained on earlier years and evaluated on a later one.

The formula applies the citywide hourly profile to every station. This model uses hierarchical
shrinkage: station profiles shrink toward their district's, and district profiles toward the city's.
Prior strengths are tuned by predicting the last training year from the years before it.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcover.config import MODEL_YEAR, ScoringRules
from pedalcover.functions import geo
from pedalcover.functions.naming import aliased_exprs
from pedalcover.functions.numbers import double
from pedalcover.operators.joins import with_group_aggregates
from pedalcover.operators.staging import materialize, measure
from pedalcover.operators.station_risk import count_crashes_by_station_hour
from pedalcover.sources.store import Snapshot, TableStore

DISTRICT_SIZE_M = 1500.0

# Candidate pseudo-counts, in crashes, for shrinking a profile toward its parent level.
PRIOR_STRENGTHS = (3.0, 10.0, 30.0, 100.0, 300.0, 1000.0)

# Pseudo-counts for the baseline, which is the product of the station share and the hour share.
STATION_PRIOR = 2
HOUR_PRIOR = 1

_STATION_WINDOW = "OVER (PARTITION BY station_id)"


def train_station_hours(
    stations: DataFrame, bike_crashes: DataFrame, folder: str
) -> Snapshot:
    """Save `predictions` and record the model and baseline metrics in the snapshot's `figures`."""
    with TableStore(stations.sparkSession, folder).commit() as snapshot:
        predictions, snapshot.figures = predict_station_hours(stations, bike_crashes)
        snapshot.replace("predictions", predictions)
    return snapshot


def predict_station_hours(
    stations: DataFrame,
    bike_crashes: DataFrame,
    year: int = MODEL_YEAR,
    rules: ScoringRules = ScoringRules(),
) -> tuple[DataFrame, dict[str, Any]]:
    """Return each station-hour's predicted_share of the year's crashes, plus metrics and the tuned priors.

    The metrics are the mean log-likelihood of the year's crashes under the model and the baseline.
    """
    station_hours = materialize(
        count_crashes_by_station_hour(
            stations,
            bike_crashes,
            rules,
            older=f"year(crash_dt) < {year - 1}",
            past_crashes=f"year(crash_dt) < {year}",
            observed_crashes=f"year(crash_dt) = {year}",
        )
        .withColumns(geo.grid_cell("latitude", "longitude", DISTRICT_SIZE_M))
        .drop("name", "latitude", "longitude")
    )
    prior_strengths = _tune_prior_strengths(station_hours)
    model_inputs = _with_baseline_and_counts(station_hours, "past_crashes").withColumns(
        {name: double(value) for name, value in prior_strengths.items()}
    )
    predicted_share = F.expr(
        f"station_share * profile / sum(profile) {_STATION_WINDOW}"
    )
    mean_log_likelihood_sql = (
        "try_divide(sum(observed_crashes * ln({})), sum(observed_crashes))".format
    )
    scored, metrics = measure(
        _with_hourly_weight(model_inputs).withColumn(
            "predicted_share", predicted_share
        ),
        model_quality=mean_log_likelihood_sql("predicted_share"),
        baseline_quality=mean_log_likelihood_sql("station_share * hour_share"),
    )
    predictions = scored.select(
        "station_id",
        "hour_of_day",
        "past_crashes",
        "observed_crashes",
        "predicted_share",
    )
    return predictions, {**metrics, **prior_strengths}


def _tune_prior_strengths(station_hours: DataFrame) -> dict[str, float]:
    """Grid-search both prior strengths in one job. On ties or with no data, prefer the strongest priors."""
    param_names = ("district_prior", "station_prior")
    trials = _with_baseline_and_counts(station_hours, "older")
    for name in param_names:
        trials = trials.withColumn(name, F.explode(F.lit(list(PRIOR_STRENGTHS))))
    best_trial = (
        _with_hourly_weight(trials)
        .withColumn("recent", F.expr("past_crashes - older"))
        .groupBy("station_id", *param_names)
        .agg(
            *aliased_exprs(
                fit="sum(recent * ln(profile)) - sum(recent) * ln(sum(profile))"
            )
        )
        .groupBy(*param_names)
        .agg(*aliased_exprs(fit="round(sum(fit), 6)"))
        .orderBy(*map(F.desc, ("fit", *param_names)))
        .first()
    )
    return {
        name: best_trial[name] if best_trial else max(PRIOR_STRENGTHS)
        for name in param_names
    }


def _with_baseline_and_counts(station_hours: DataFrame, count_column: str) -> DataFrame:
    """Add the baseline shares and each level's rolling crash counts, centred on the row's hour."""
    counts = with_group_aggregates(
        station_hours.withColumn("n", F.col(count_column)),
        ["hour_of_day"],
        city_n="sum(n)",
    )
    counts = with_group_aggregates(
        counts, ["cell_x", "cell_y", "hour_of_day"], district_n="sum(n)"
    )
    station_count_sql = "count(*) / 24"
    counts = with_group_aggregates(
        counts, station_mass=f"sum(n) + {STATION_PRIOR} * {station_count_sql}"
    )
    return counts.selectExpr(
        "*",
        f"sum(n) {_STATION_WINDOW} AS station_total",
        f"sum(district_n) {_STATION_WINDOW} AS district_total",
        f"(sum(n) {_STATION_WINDOW} + {STATION_PRIOR}) / station_mass AS station_share",
        f"(city_n + {HOUR_PRIOR}) / sum(city_n + {HOUR_PRIOR}) {_STATION_WINDOW} AS hour_share",
    ).selectExpr(
        "*",
        f"{_rolling_sum_sql('n')} AS station_around",
        f"{_rolling_sum_sql('district_n')} AS district_around",
        f"{_rolling_sum_sql('hour_share')} AS share_around",
    )


def _with_hourly_weight(model_inputs: DataFrame) -> DataFrame:
    """Add `profile`, the unnormalised weight of each hour within its station.

    Each level's lift is its ratio of observed to expected crashes, with its prior added to both.
    """
    return model_inputs.selectExpr(
        "*",
        "(district_around + district_prior) / (district_total * share_around + district_prior)"
        " AS district_lift",
        "(station_around + station_prior)"
        " / (station_total * share_around * district_lift + station_prior) AS station_lift",
        "hour_share * district_lift * station_lift AS profile",
    )


def _rolling_sum_sql(column: str) -> str:
    """Build SQL for a centred five-hour rolling sum that wraps around midnight."""
    frames = (
        "2 PRECEDING AND 2 FOLLOWING",
        "23 PRECEDING AND 22 PRECEDING",
        "22 FOLLOWING AND 23 FOLLOWING",
    )
    window_spec = "PARTITION BY station_id ORDER BY hour_of_day"
    return " + ".join(
        f"coalesce(sum({column}) OVER ({window_spec} ROWS BETWEEN {frame}), 0)"
        for frame in frames
    )
