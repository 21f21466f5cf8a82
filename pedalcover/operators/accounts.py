"""Pilot accounting: policy-to-ride reconciliation and reserves for incurred but not reported (IBNR) claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalcover.config import Assumptions
from pedalcover.functions.naming import aliased_exprs
from pedalcover.operators.bloom import BloomFilter
from pedalcover.operators.joins import lookup_join, with_group_aggregates
from pedalcover.operators.pricing import PricingModel
from pedalcover.operators.staging import materialize, get_table_size

MATCHED = "matched"

# Reconciliation exceptions in priority order. The first matching condition determines a policy's outcome.
EXCEPTIONS = {
    "no_ride": "logged IS NULL",
    "double_cover": "policy_id != first_policy",
    "bought_late": "bought_at > started_at",
    "unpriced": "model_cents IS NULL",
    "charge_missing": "charged_cents IS NULL",
}


def deduplicate_policy_sales(policies: DataFrame) -> DataFrame:
    """Deduplicate redelivered policy records and add sale_month."""
    sales = policies.select(
        "policy_id", "ride_id", "bought_at", "charged_cents"
    ).distinct()
    return sales.withColumn("sale_month", F.expr("trunc(date(bought_at), 'MM')"))


def reconcile_sales(
    policies: DataFrame, trips: DataFrame, model: PricingModel
) -> DataFrame:
    """Return each policy with its ride's start time, model premium, charge discrepancy and reconciliation outcome.

    Duplicate ride records resolve to the earliest start time and the highest premium. Most rides are
    uninsured, so a Bloom filter of insured ride IDs prunes them before pricing and shuffling.
    """
    sales = materialize(deduplicate_policy_sales(policies))
    ride_id = F.col("ride_id")
    candidates = BloomFilter.of(sales, ride_id, get_table_size(sales).rows).keep(
        trips.filter(ride_id.isNotNull()), ride_id
    )
    ride_aggs = {
        "logged": "count(*)",
        "started_at": "min(started_at)",
        "model_cents": "bigint(max(premium_cents))",
    }
    first_policies = sales.groupBy(ride_id).agg(
        *aliased_exprs(first_policy="min(struct(bought_at, policy_id)).policy_id")
    )
    rides = (
        model.quote(candidates)
        .groupBy(ride_id)
        .agg(*aliased_exprs(**ride_aggs))
        .join(first_policies, "ride_id")
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in EXCEPTIONS.items()
    )
    return lookup_join(
        sales, rides, ["ride_id"], [*ride_aggs, "first_policy"], "left"
    ).selectExpr(
        "policy_id",
        "ride_id",
        "sale_month",
        "started_at",
        "charged_cents",
        "model_cents",
        "charged_cents - model_cents AS gap_cents",
        f"CASE {when_clauses} ELSE '{MATCHED}' END AS outcome",
    )


def revenue_statement(
    reconciled: DataFrame, partner_rate: float = Assumptions.partner_rate
) -> DataFrame:
    """Aggregate the policy count, cents charged and operator's revenue share by sale_month and outcome."""
    charged_sql = "coalesce(sum(charged_cents), 0)"
    aggs = aliased_exprs(
        policy_count="count(*)",
        charged_cents=charged_sql,
        partner_share_cents=f"{partner_rate}D * {charged_sql}",
    )
    return (
        reconciled.groupBy("sale_month", "outcome")
        .agg(*aggs)
        .orderBy("sale_month", "outcome")
    )


def estimate_ibnr_reserves(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Estimate the IBNR reserve for each sale month using the chain-ladder method.

    The latest sale month is the valuation month. Age-to-age factors for paid claims are estimated from
    sufficiently mature months, and each month's reported amount is projected through its remaining development
    periods. Claims reported after the valuation month are excluded and returned as later_cents for comparison.
    """
    sales = materialize(
        deduplicate_policy_sales(policies).select(
            "policy_id", "sale_month", "charged_cents"
        )
    )
    months = sales.groupBy("sale_month").agg(
        *aliased_exprs(premium_cents="coalesce(sum(charged_cents), 0)")
    )
    months = with_group_aggregates(months, closing="max(sale_month)").withColumn(
        "age_months", F.expr(_months_since_sale_sql("closing"))
    )
    paid_claims = claims.filter("claim_status = 'paid' AND payout_cents IS NOT NULL")
    grouped_claims = paid_claims.groupBy(
        "policy_id", *aliased_exprs(reported="trunc(date(reported_at), 'MM')")
    )
    triangle = materialize(
        lookup_join(
            grouped_claims.agg(*aliased_exprs(cents="sum(payout_cents)")),
            sales,
            ["policy_id"],
            ["sale_month"],
        )
        .groupBy(
            "sale_month",
            *aliased_exprs(lag=f"greatest({_months_since_sale_sql('reported')}, 0)"),
        )
        .agg(*aliased_exprs(cents="sum(cents)"))
        .join(months, "sale_month", "right")
    )
    monthly_totals = triangle.groupBy("sale_month", "age_months", "premium_cents").agg(
        *aliased_exprs(
            reported_cents="sum(IF(lag <= age_months, cents, 0))",
            later_cents="sum(IF(lag > age_months, cents, 0))",
        )
    )
    reserve_sql = "reported_cents * (development_factor - 1)"
    return monthly_totals.join(_development_factors(triangle), "age_months").selectExpr(
        "sale_month",
        "age_months",
        "premium_cents",
        "reported_cents",
        "development_factor",
        f"{reserve_sql} AS reserve_cents",
        f"try_divide(reported_cents + {reserve_sql}, premium_cents) AS ultimate_loss_ratio",
        "later_cents",
    )


def _development_factors(triangle: DataFrame) -> DataFrame:
    """Compute the cumulative development factor per age_months as the product of the remaining age-to-age factors.

    Each amount counts as growth in step lag - 1, and towards the denominator of every later step that its sale
    month has completed. Denominators are therefore running sums over at most one row per calendar month.
    """
    deltas_sql = "stack(3, lag - 1, 0L, known, lag, known, 0L, age_months, -known, 0L) AS (step, base_change, growth)"
    steps = (
        triangle.withColumn("known", F.expr("IF(lag <= age_months, cents, 0)"))
        .selectExpr(deltas_sql)
        .groupBy("step")
        .agg(*aliased_exprs(base_change="sum(base_change)", growth="sum(growth)"))
    )
    base = F.sum("base_change").over(Window.orderBy("step"))
    factors = steps.withColumn(
        "factor", F.coalesce(F.try_divide(base + F.col("growth"), base), F.lit(1.0))
    )
    cumulative_factor = F.product("factor").over(Window.orderBy(F.desc("step")))
    return factors.select(
        F.col("step").alias("age_months"), cumulative_factor.alias("development_factor")
    )


def _months_since_sale_sql(month_col: str) -> str:
    return f"12 * (year({month_col}) - year(sale_month)) + month({month_col}) - month(sale_month)"
