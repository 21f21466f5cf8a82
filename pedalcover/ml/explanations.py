"""SHAP values for a boosted model, which decompose each ride's score into per-feature contributions.

Implements the path-dependent Shapley values of Lundberg et al., "From Local Explanations to Global
Understanding with Explainable AI for Trees" (2020). An excluded feature is marginalised by following
both branches of its splits, weighted by their share of the training rides.

A leaf's contribution depends only on which of its few path conditions a ride satisfies, so it is
precomputed for each combination and looked up with native Spark expressions.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from pedalcover.functions.numbers import double
from pedalcover.ml.classifiers import BOOSTED
from pedalcover.operators.joins import lookup_join
from pedalcover.sources.store import Snapshot


class Condition(NamedTuple):
    """A feature's interval (low, high] on a tree path; `cover` is the fraction of training rides its splits retain."""

    low: float = -math.inf
    high: float = math.inf
    cover: float = 1.0


class Leaf(NamedTuple):
    """A leaf's prediction and the per-feature conditions a ride must satisfy to reach it."""

    value: float
    conditions: Mapping[str, Condition]


def explain(snapshot: Snapshot, predictions: DataFrame) -> DataFrame:
    """Add base_value, a NAME_effect column per feature, clipping_effect and top_feature.

    `predictions` must contain the saved boosted model's features and probability. The base value and
    effects sum to that probability; clipping_effect is the adjustment from clipping it to (0, 1].
    """
    model_metadata = snapshot.figures["model"]
    if model_metadata["kind"] != BOOSTED:
        raise ValueError(
            f"only a {BOOSTED} model can be explained, not a {model_metadata['kind']} one"
        )
    features = model_metadata["features"]
    leaves = extract_leaves(snapshot)
    base_value = sum(
        leaf.value * math.prod(c.cover for c in leaf.conditions.values())
        for leaf in leaves
    )

    terms_by_feature = defaultdict(list)
    for leaf in leaves:
        for feature in leaf.conditions:
            terms_by_feature[feature].append(_shapley_lookup_sql(leaf, feature))
    effects = {
        f"{name}_effect": F.expr(_balanced_sum_sql(terms_by_feature[name]))
        for name in features
    }
    # Distinct feature rows are small but CPU-intensive, so set the partition count instead of relying on data size.
    num_partitions = snapshot.spark.sparkContext.defaultParallelism
    effects_lookup = (
        predictions.select(*features)
        .distinct()
        .repartition(num_partitions, *features)
        .withColumns(effects)
    )

    magnitudes_sql = ", ".join(f"(abs({name}_effect), '{name}')" for name in features)
    return lookup_join(
        predictions, effects_lookup, features, list(effects)
    ).withColumns(
        {
            "base_value": double(base_value),
            "clipping_effect": F.expr(
                f"probability - {base_value}D - ({' + '.join(effects)})"
            ),
            "top_feature": F.expr(f"array_max(array({magnitudes_sql})).col2"),
        }
    )


def extract_leaves(snapshot: Snapshot) -> list[Leaf]:
    """Return the leaves of all trees. The result size is bounded by the number of trees and their depth."""
    model_metadata = snapshot.figures["model"]
    if model_metadata["path"] is None:
        return [Leaf(model_metadata["base_rate"], {})]
    path = f"{snapshot.folder}/{model_metadata['path']}"
    trees: dict[int, dict[int, Row]] = defaultdict(dict)
    for row in snapshot.spark.read.parquet(f"{path}/data").collect():
        trees[row.treeID][row.nodeData.id] = row.nodeData
    return [
        Leaf(weight * leaf.value, leaf.conditions)
        for tree_id, weight in enumerate(GBTRegressionModel.load(path).treeWeights)
        for leaf in _traverse_tree(trees[tree_id], 0, model_metadata["features"], {})
    ]


def _traverse_tree(
    nodes: Mapping[int, Row],
    node_id: int,
    features: Sequence[str],
    path_conditions: Mapping[str, Condition],
) -> Iterator[Leaf]:
    node = nodes[node_id]
    if node.leftChild < 0:
        yield Leaf(node.prediction, path_conditions)
        return
    feature = features[node.split.featureIndex]
    threshold = node.split.leftCategoriesOrThreshold[0]
    condition = path_conditions.get(feature, Condition())
    child_bounds = {
        node.leftChild: (condition.low, min(condition.high, threshold)),
        node.rightChild: (max(condition.low, threshold), condition.high),
    }
    for child_id, bounds in child_bounds.items():
        cover = (
            condition.cover * nodes[child_id].impurityStats[0] / node.impurityStats[0]
        )
        yield from _traverse_tree(
            nodes,
            child_id,
            features,
            {**path_conditions, feature: Condition(*bounds, cover)},
        )


def _shapley_lookup_sql(leaf: Leaf, feature: str) -> str:
    """Build SQL that looks up the feature's Shapley value for this leaf by a bitmask of satisfied conditions."""
    bits = {name: 1 << index for index, name in enumerate(leaf.conditions)}
    bitmask_sql = " + ".join(
        f"IF({name} > double('{c.low}') AND {name} <= double('{c.high}'), {bits[name]}, 0)"
        for name, c in leaf.conditions.items()
    )
    shapley_values = (
        _compute_shapley_value(
            leaf, feature, {name: bool(bitmask & bit) for name, bit in bits.items()}
        )
        for bitmask in range(1 << len(bits))
    )
    return f"array({', '.join(f'{value}D' for value in shapley_values)})[{bitmask_sql}]"


def _compute_shapley_value(
    leaf: Leaf, feature: str, satisfied: Mapping[str, bool]
) -> float:
    """Compute the feature's average marginal contribution to the leaf's expected value."""
    other_features = [name for name in leaf.conditions if name != feature]
    path_weight = sum(
        math.prod(
            satisfied[name] if name in coalition else leaf.conditions[name].cover
            for name in other_features
        )
        / (len(leaf.conditions) * math.comb(len(other_features), size))
        for size in range(len(other_features) + 1)
        for coalition in combinations(other_features, size)
    )
    return (
        leaf.value * (satisfied[feature] - leaf.conditions[feature].cover) * path_weight
    )


def _balanced_sum_sql(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced tree to limit expression depth."""
    if len(terms) <= 1:
        return terms[0] if terms else "0D"
    mid = len(terms) // 2
    return f"({_balanced_sum_sql(terms[:mid])} + {_balanced_sum_sql(terms[mid:])})"
