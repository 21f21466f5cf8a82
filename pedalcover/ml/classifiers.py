"""Train, save and evaluate binary classifiers for rare ride outcomes.

Models are trained on rides before a cutoff date and evaluated on rides on or after it. This
time-based split matches how they would be used: to price future rides.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcover.functions.naming import aliased_exprs
from pedalcover.functions.numbers import double
from pedalcover.operators.distributions import roc_curve
from pedalcover.operators.staging import run_concurrently, measure, get_table_size
from pedalcover.sources.store import PendingSnapshot, Snapshot

LOGISTIC = "logistic"
BOOSTED = "boosted"

HOLDOUT_START_DATE = date(2025, 10, 1)

_ROWS_PER_TASK = 50_000
_MIN_PROBABILITY = 1e-6
_REPORTED_DECIMALS = 5


def before(timestamp_column: str, cutoff: date) -> str:
    """Return a SQL predicate that is true for timestamps before the start of the cutoff date."""
    return f"{timestamp_column} < TIMESTAMP_NTZ '{cutoff.isoformat()}'"


def fit(
    snapshot: PendingSnapshot,
    kind: str,
    rides: DataFrame,
    features: Sequence[str],
    label_column: str,
) -> None:
    """Fit a model on all rides and save it to the pending snapshot.

    Rides with identical features and label are aggregated into one weighted row. The fit is
    equivalent, but it iterates over a table whose size stays bounded as the ride count grows. If
    only one class is present, the model falls back to the smoothed base rate.
    """
    weighted_rows, totals = measure(
        rides.groupBy(*features, F.col(label_column).alias("label")).agg(
            *aliased_exprs(weight="double(count(*))")
        ),
        rides="coalesce(sum(weight), 0D)",
        positives="coalesce(sum(weight * label), 0D)",
    )
    base_rate = (totals["positives"] + 0.5) / (totals["rides"] + 1)
    path = None
    if 0 < totals["positives"] < totals["rides"]:
        # Fix the partitioning and row order for reproducibility, since candidate tree splits depend on them.
        num_partitions = get_table_size(weighted_rows).rows // _ROWS_PER_TASK + 1
        sorted_rows = weighted_rows.repartition(
            num_partitions, *features
        ).sortWithinPartitions(*features, "label")
        path = snapshot.new_path("model")
        _build_estimator(kind, totals["rides"]).fit(
            _with_feature_vector(sorted_rows, features)
        ).save(f"{snapshot.folder}/{path}")
    snapshot.figures = {
        "model": {
            "kind": kind,
            "features": list(features),
            "path": path,
            "base_rate": base_rate,
        },
        "training_rides": int(totals["rides"]),
    }


def with_probability(snapshot: Snapshot, rides: DataFrame) -> DataFrame:
    """Load the saved model and add a `probability` column. `rides` must contain the model's features."""
    model_metadata = snapshot.figures["model"]
    if model_metadata["path"] is None:
        return rides.withColumn("probability", double(model_metadata["base_rate"]))
    path = f"{snapshot.folder}/{model_metadata['path']}"
    vectors = _with_feature_vector(rides, model_metadata["features"])
    if model_metadata["kind"] == LOGISTIC:
        scored = LogisticRegressionModel.load(path).transform(vectors)
        probability = vector_to_array(F.col("probability"))[1]
    else:
        scored = GBTRegressionModel.load(path).transform(vectors)
        probability = F.expr(f"least(greatest(prediction, {_MIN_PROBABILITY}D), 1D)")
    return scored.select(*rides.columns, probability.alias("probability"))


def evaluate(
    snapshot: PendingSnapshot, predictions: DataFrame, label_column: str
) -> None:
    """Save held-out predictions and their calibration, and compare the model's AUC with the formula's."""
    saved_predictions = snapshot.replace("predictions", predictions).withColumn(
        "level", F.round("probability", _REPORTED_DECIMALS)
    )
    mean_exprs = aliased_exprs(
        mean_probability="avg(probability)", observed_rate=f"avg({label_column})"
    )
    model_auc, formula_auc, overall_metrics, _ = run_concurrently(
        snapshot.spark,
        lambda: _compute_auc(saved_predictions, "level", label_column),
        lambda: _compute_auc(saved_predictions, "premium_usd", label_column),
        lambda: saved_predictions.agg(*mean_exprs).first().asDict(),
        lambda: snapshot.replace(
            "calibration", _compute_calibration(saved_predictions, label_column)
        ),
    )
    best_predictor = None
    if model_auc is not None:
        best_predictor = "model" if model_auc > formula_auc else "formula"
    snapshot.figures.update(
        held_out_rides=snapshot.stored_rows("predictions"),
        model_auc=model_auc,
        formula_auc=formula_auc,
        better=best_predictor,
        **overall_metrics,
    )


def _build_estimator(kind: str, rides: float) -> Estimator:
    if kind == LOGISTIC:
        # Scale the L2 penalty by 1 / rides so it acts as a fixed prior that matters less as data grows.
        return LogisticRegression(
            weightCol="weight", regParam=10 / rides, maxIter=50, tol=1e-5
        )
    if kind == BOOSTED:
        # Use squared loss so leaves estimate the rate directly. Spark's log-loss trees take plain
        # gradient steps and would need hundreds of trees to converge to a rate near 1%.
        return GBTRegressor(
            weightCol="weight",
            maxIter=12,
            stepSize=0.3,
            maxDepth=3,
            minWeightFractionPerNode=0.01,
            seed=1,
        )
    raise ValueError(f"kind must be {LOGISTIC!r} or {BOOSTED!r}, not {kind!r}")


def _with_feature_vector(rides: DataFrame, features: Sequence[str]) -> DataFrame:
    return rides.withColumn(
        "features", array_to_vector(F.array(*features).cast("array<double>"))
    )


def _compute_auc(
    predictions: DataFrame, score_column: str, label_column: str
) -> float | None:
    return (
        roc_curve(predictions, score_column, label_column).agg(F.max("auc")).first()[0]
    )


def _compute_calibration(predictions: DataFrame, label_column: str) -> DataFrame:
    """Compute predicted and observed rates per decile of rides, numbered from lowest to highest risk."""
    score_bins = predictions.groupBy("level").agg(
        *aliased_exprs(
            rides="count(*)",
            expected="sum(probability)",
            observed=f"sum({label_column})",
        )
    )
    decile_sql = "int(10 * (sum(rides) OVER (ORDER BY level) - rides) div sum(rides) OVER ()) + 1"
    return (
        score_bins.withColumn("decile", F.expr(decile_sql))
        .groupBy("decile")
        .agg(
            *aliased_exprs(
                ride_count="sum(rides)",
                mean_probability="sum(expected) / sum(rides)",
                observed_rate="sum(observed) / sum(rides)",
            )
        )
    )
