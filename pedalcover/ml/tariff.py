"""Multiplicative tariff fitted to the pilot's paid claims by the method of marginal totals (Bailey, 1963).

A ride's claim rate is a base rate times one multiplier per rating factor. For every factor level, the fit
satisfies fitted claims + multiplier = actual claims + 1. This is equivalent to a Poisson regression with one
pseudo-claim per level, which shrinks the multipliers of sparse levels towards 1.

The number of stations is unbounded, so they stay on the executors: given the other multipliers, each station
multiplier has a closed form. The few remaining levels are solved by Newton's method, using sums that Spark
aggregates over all stations.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcover.functions.naming import aliased_exprs
from pedalcover.operators.bloom import BloomFilter
from pedalcover.operators.joins import lookup_join, with_group_aggregates
from pedalcover.operators.staging import materialize, measure, get_table_size
from pedalcover.sources.store import Snapshot, TableStore

STATION_FACTOR = "start_station_id"
SHARED_FACTORS = ("hour_of_day", "day_of_week", "member_casual", "rideable_type")
MAX_SHARED_LEVELS = 1000

_TOLERANCE = 1e-7
_MAX_ITERATIONS = 100


def train_tariff(
    priced_rides: DataFrame, outcomes: DataFrame, store_path: str
) -> Snapshot:
    """Fit on insured rides with a valid start time, labelled by the pilot's ride_outcomes, and overwrite table `tariff`."""
    outcomes = materialize(outcomes)
    ride_id = F.col("ride_id")
    candidates = BloomFilter.of(outcomes, ride_id, get_table_size(outcomes).rows).keep(
        priced_rides, ride_id
    )
    insured_rides = lookup_join(
        candidates.filter("started_at IS NOT NULL"),
        outcomes,
        ["ride_id"],
        ["has_paid_claim"],
    )
    with TableStore(priced_rides.sparkSession, store_path).commit() as snapshot:
        tariff = snapshot.replace("tariff", fit_tariff(insured_rides))
        summary_aggs = {
            "base_rate": "max(base_rate)",
            "lowest": "min(multiplier)",
            "highest": "max(multiplier)",
        }
        snapshot.figures = (
            tariff.agg(*aliased_exprs(levels="count(*)", **summary_aggs))
            .first()
            .asDict()
        )
    return snapshot


def fit_tariff(
    rides: DataFrame, shared_factors: Sequence[str] = SHARED_FACTORS
) -> DataFrame:
    """Fit a tariff to rides labelled with has_paid_claim, returning one row per factor and level.

    Levels are cast to strings, and null is treated as a level of its own. Raises ValueError if there are more
    than MAX_SHARED_LEVELS non-station levels, since such a tariff would be too large to interpret.
    """
    factors = [STATION_FACTOR, *shared_factors]
    cells = rides.groupBy(*(F.col(name).cast("string").alias(name) for name in factors))
    cells, stats = measure(
        cells.agg(*aliased_exprs(trips="count(*)", claims="sum(has_paid_claim)")),
        base_rate="coalesce(sum(claims) / sum(trips), 0D)",
    )
    levels = (
        cells.unpivot("claims", list(shared_factors), "factor", "level")
        .groupBy("factor", "level")
        .sum("claims")
    )
    levels = levels.orderBy("factor", "level").take(MAX_SHARED_LEVELS + 1)
    if len(levels) > MAX_SHARED_LEVELS:
        raise ValueError(f"{shared_factors} have more than {MAX_SHARED_LEVELS} levels")

    def encode_factor(factor: str) -> Column:
        index_by_level = {
            row.level: index for index, row in enumerate(levels) if row.factor == factor
        }
        null_index = F.lit(index_by_level.pop(None, None))
        names = F.lit(list(index_by_level)).cast("array<string>")
        indices = F.lit(list(index_by_level.values())).cast("array<int>")
        return F.coalesce(F.map_from_arrays(names, indices)[F.col(factor)], null_index)

    expected_claims = F.col("trips") * stats["base_rate"]
    cells = cells.withColumns(
        {
            "levels": F.array(*map(encode_factor, shared_factors)),
            "expected": expected_claims,
        }
    )
    station_aggs = aliased_exprs(
        claims="sum(claims)", cells="collect_list(struct(levels, expected))"
    )
    shared_multipliers = _fit_shared_multipliers(
        materialize(cells.groupBy(STATION_FACTOR).agg(*station_aggs)),
        [row[2] for row in levels],
    )

    cell_multipliers = [
        F.lit(shared_multipliers).cast("array<double>")[F.col("levels")[i]]
        for i in range(len(shared_factors))
    ]
    rated = cells.withColumn("shared", F.array(*cell_multipliers))
    rated = rated.withColumn(
        "expected",
        F.expr("aggregate(shared, expected, (rate, factor) -> rate * factor)"),
    )
    rated = with_group_aggregates(
        rated, [STATION_FACTOR], at_station="(sum(claims) + 1) / (sum(expected) + 1)"
    )
    multiplier_exprs = [
        "at_station",
        *(f"shared[{i}]" for i in range(len(shared_factors))),
    ]
    stack_args = ", ".join(
        f"'{name}', `{name}`, {expr}"
        for name, expr in zip(factors, multiplier_exprs, strict=True)
    )
    unpivoted = rated.selectExpr(
        "*", f"stack({len(factors)}, {stack_args}) AS (factor, level, multiplier)"
    )
    return unpivoted.groupBy("factor", "level").agg(
        *aliased_exprs(
            trip_count="sum(trips)",
            claim_trips="sum(claims)",
            base_rate=f"{stats['base_rate']!r}D",
        ),
        *aliased_exprs(
            multiplier="max(multiplier)", fitted_claims="sum(expected * at_station)"
        ),
    )


def with_tariff_rate(rides: DataFrame, tariff: DataFrame) -> DataFrame:
    """Add claim_rate from a fitted tariff. Rides must have its factor columns; unseen levels get a multiplier of 1."""
    tariff, stats = measure(
        tariff, base_rate="max(base_rate)", factors="sort_array(collect_set(factor))"
    )
    rides = rides.withColumn("claim_rate", F.lit(stats["base_rate"]).cast("double"))
    for factor in stats["factors"]:
        keyed_rides = rides.withColumn("_level", F.col(factor).cast("string"))
        levels = tariff.filter(tariff.factor == factor)
        rides = lookup_join(
            keyed_rides,
            levels,
            {"_level": "level"},
            {"_factor": "multiplier"},
            "left",
            null_safe=True,
        )
        rides = rides.withColumn(
            "claim_rate", F.expr("claim_rate * coalesce(_factor, 1D)")
        ).drop("_level", "_factor")
    return rides


def _fit_shared_multipliers(stations: DataFrame, claims: Sequence[int]) -> list[float]:
    """Minimise the convex loss over log multipliers by Newton's method, halving any step that increases the loss."""
    target_claims = np.array(claims, np.float64) + 1
    log_multipliers = np.zeros(len(claims))
    step = np.zeros(len(claims))
    best_loss = np.inf
    for _ in range(_MAX_ITERATIONS):
        candidate = log_multipliers + step
        loss, fitted_claims, hessian = _compute_station_loss_terms(stations, candidate)
        loss += (np.exp(candidate) - target_claims * candidate).sum()
        if loss > best_loss + 1e-12 * abs(best_loss):
            step /= 2
            continue
        log_multipliers, best_loss = candidate, loss
        step = np.linalg.solve(
            hessian + np.diag(np.exp(log_multipliers)),
            target_claims - fitted_claims - np.exp(log_multipliers),
        )
        step_norm = np.abs(step).max(initial=0)
        if step_norm < _TOLERANCE:
            return np.exp(log_multipliers + step).tolist()
        step /= max(step_norm, 1)
    raise ArithmeticError(f"the tariff did not settle in {_MAX_ITERATIONS} passes")


def _compute_station_loss_terms(
    stations: DataFrame, log_multipliers: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the station loss term, its gradient and its Hessian, with each station multiplier at its optimum."""
    num_levels = len(log_multipliers)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        loss = 0.0
        gradient = np.zeros(num_levels)
        hessian = np.zeros((num_levels, num_levels))
        for batch in batches:
            cells = batch["cells"].flatten()
            station_indices = batch["cells"].value_parent_indices().to_numpy()
            levels = cells.field("levels").flatten().to_numpy().reshape(len(cells), -1)
            expected_claims = cells.field("expected").to_numpy() * np.exp(
                log_multipliers[levels].sum(axis=1)
            )
            target_claims = batch["claims"].to_numpy() + 1
            exposure = np.bincount(station_indices, expected_claims) + 1
            fitted_claims = (
                expected_claims * (target_claims / exposure)[station_indices]
            )
            fitted_by_station = np.zeros((len(batch), num_levels))
            np.add.at(
                fitted_by_station,
                (station_indices[:, None], levels),
                fitted_claims[:, None],
            )
            np.add.at(
                hessian,
                (levels[:, :, None], levels[:, None, :]),
                fitted_claims[:, None, None],
            )
            hessian -= fitted_by_station.T / target_claims @ fitted_by_station
            gradient += fitted_by_station.sum(axis=0)
            loss += target_claims @ np.log(exposure)
        values = np.concatenate([[loss], gradient, hessian.ravel()])
        yield pa.record_batch(
            {"place": np.flatnonzero(values), "value": values[values != 0]}
        )

    sums = (
        stations.mapInArrow(aggregate_partition, "place bigint, value double")
        .groupBy("place")
        .sum("value")
        .toArrow()
    )
    values = np.zeros(1 + num_levels + num_levels * num_levels)
    values[sums[0].to_numpy()] = sums[1].to_numpy()
    return (
        values[0],
        values[1 : 1 + num_levels],
        values[1 + num_levels :].reshape(num_levels, num_levels),
    )
