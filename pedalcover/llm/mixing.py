"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source first contributes as many full epochs as fit its target. For the remainder, each document gets an
exponential sampling key divided by its quality weight, and documents are selected in key order until their
cumulative size reaches the target. The cumulative sum is range-partitioned by key, so a source that dominates
the corpus is spread across tasks rather than causing skew. Sources are never collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcover.functions.naming import aliased_exprs
from pedalcover.llm.rows import (
    KEY,
    column,
    row_key,
    unique_column_name,
    join_results,
    word_count,
)
from pedalcover.operators.joins import lookup_join
from pedalcover.operators.ranking import with_running_totals
from pedalcover.operators.staging import materialize, measure

_MANTISSA_BITS = 52


def letter_ratio(text: Column) -> Column:
    """Return the fraction of letters and spaces in a text (0 if empty), for use as a model-free quality weight."""
    other_char_count = F.length(F.regexp_replace(text, r"[\p{L}\p{M} ]++", ""))
    return F.coalesce(1 - F.try_divide(other_char_count, F.length(text)), F.lit(0.0))


def cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Return (source, weight) rows, assigning `cycle` round-robin to sources sorted by code point, nulls last."""
    sources = docs.select(column(source_column).alias("source")).distinct()
    ranked_sources = with_running_totals(
        sources, [F.asc_nulls_last("source")], number="1"
    )
    weights = F.lit([float(weight) for weight in cycle])
    return ranked_sources.select(
        "source",
        weights[((F.col("number") - 1) % len(cycle)).cast("int")].alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = 1.0,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Add `size`, `source_size`, `target` and `copies` (how many times each document appears in the mix).

    The budget, `budget_share` times the corpus size, is allocated by `weights`, a DataFrame of source and weight.
    Each target is capped at `max_epochs` times the source size, and the excess is redistributed by weight. Documents
    are never split, so a source misses its target by at most half a document. `size` defaults to the
    word count and `quality` to 1. The result depends on the seed but not on the partitioning.

    A null source is treated as a regular source. Sources without a positive weight get no budget, and duplicate
    weight rows are summed. Null or empty text has size 0. Very long texts are counted in full and selected if more
    than half fits. Documents with null, NaN or non-positive quality are sampled last. Ties on the sampling key are
    broken by a hash of source and text, then by ID. Rows with the same ID (including null), source and
    text are sampled together as one document. Empty input produces empty output. Other columns pass through
    unless their names collide with an output column.
    """
    if not (0 <= budget_share < math.inf and 0 < max_epochs < math.inf):
        raise ValueError(
            "budget_share must be at least 0, max_epochs positive, and both finite"
        )
    join_key = row_key(id_column, source_column, text_column)
    size = (
        word_count(column(text_column))
        if size is None
        else F.greatest(size.cast("long"), F.lit(0))
    )
    quality = (
        F.lit(1.0) if quality is None else F.nanvl(quality.cast("double"), F.lit(0.0))
    )
    doc_stats = docs.select(
        *join_key,
        column(source_column).alias("source"),
        size.alias("size"),
        quality.alias("quality"),
    )
    unique_docs = materialize(
        doc_stats.groupBy(*KEY, "source").agg(
            *aliased_exprs(size="max(size)", mass="sum(size)", quality="max(quality)")
        )
    )

    order = [
        F.col("source"),
        F.asc_nulls_last("draw"),
        F.col("variant"),
        F.col("doc_id"),
    ]
    ranked = materialize(
        with_running_totals(
            unique_docs.withColumn("draw", _exponential_draw(seed)),
            order,
            through="mass",
        )
    )
    sources = ranked.groupBy("source").agg(
        *aliased_exprs(source_size="sum(mass)", before="min(through - mass)")
    )
    targets = _with_targets(sources, weights, budget_share, max_epochs)

    plan = lookup_join(
        ranked, targets, ["source"], ["source_size", "before", "target"], null_safe=True
    )
    full_epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    in_partial_epoch = F.expr("through - before - mass / 2") < F.col(
        "target"
    ) - full_epochs * F.col("source_size")
    copies = (full_epochs + in_partial_epoch.cast("long")).alias("copies")
    return join_results(
        docs, join_key, plan.select(*KEY, "size", "source_size", "target", copies)
    )


def expand_mix_plan(plan: DataFrame) -> DataFrame:
    """Explode each plan row into `copies` rows, numbered by a zero-based `epoch` column."""
    epoch_column = unique_column_name(plan, "_epoch")
    exploded = plan.filter("copies > 0").withColumn(
        epoch_column, F.expr("explode(sequence(0L, copies - 1))")
    )
    return exploded.withColumn("epoch", F.col(epoch_column)).drop(epoch_column)


def _exponential_draw(seed: int) -> Column:
    """Return a deterministic, exponentially distributed sampling key with `quality` as its rate."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *KEY), 64 - _MANTISSA_BITS)
    exponential = -F.log((bits + 0.5) / 2**_MANTISSA_BITS)
    return F.when(F.col("quality") > 0, exponential / F.col("quality"))


def _with_targets(
    sources: DataFrame, weights: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Allocate targets by water-filling: raise the budget per unit of weight until no more sources hit their cap."""
    valid_weights = weights.filter("weight > 0 AND weight < double('inf')")
    source_weights = valid_weights.groupBy("source").agg(
        *aliased_exprs(weight="double(sum(weight))")
    )
    weighted = lookup_join(
        sources, source_weights, ["source"], ["weight"], "left", null_safe=True
    ).fillna({"weight": 0.0})
    sources, totals = measure(
        weighted.withColumn("ceiling", F.col("source_size") * float(max_epochs)),
        size="coalesce(sum(source_size), 0)",
        weight="sum(weight)",
    )
    budget = budget_share * totals["size"]
    rate = 0.0
    capped_size = 0.0
    uncapped_weight = totals["weight"]
    while (
        uncapped_weight
        and (next_rate := (budget - capped_size) / uncapped_weight) > rate
    ):
        rate = next_rate
        is_capped = F.col("weight") * rate > F.col("ceiling")
        capped_size, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, F.col("ceiling")).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
    return sources.withColumn(
        "target", F.least(F.col("weight") * rate, F.col("ceiling"))
    )
