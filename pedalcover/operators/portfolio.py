"""The business case: projected annual revenue and costs of the insurance product."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcover.config import CASUAL, MEMBER, Assumptions
from pedalcover.functions.naming import aliased_exprs
from pedalcover.functions.numbers import double

# SQL for each metric. A formula may reference the volumes, the assumptions and earlier metrics.
FORMULAS = {
    "casual_share": "try_divide(casual_trips, total_trips)",
    "claim_count": "yearly_bike_crashes * operator_share * claim_rate",
    "loss_per_trip": "try_divide(claim_count * payout_usd, total_trips)",
    "implied_loss_ratio": "try_divide(loss_per_trip, avg_premium)",
    "insured_trips": (
        "try_divide((casual_opt_in * casual_trips + member_opt_in * member_trips) * 12, months)"
    ),
    "written_premium": "insured_trips * avg_premium",
    "claims_cost": "insured_trips * loss_per_trip",
    "expenses": "variable_expense_rate * written_premium + fixed_expenses_usd",
    "partner_share": "partner_rate * written_premium",
    "net": "written_premium - claims_cost - expenses - partner_share",
    "loss_ratio": "try_divide(claims_cost, written_premium)",
    "combined_ratio": "try_divide(claims_cost + expenses, written_premium)",
    "margin": "try_divide(net, written_premium)",
}
ECONOMICS_COLUMNS = ("total_trips", "months", "avg_premium", *FORMULAS)

# The stress test varies each unvalidated assumption by +/-50%.
STRESS_GRID = {
    "casual_opt_in": (0.15, 0.30, 0.45),
    "member_opt_in": (0.05, 0.10, 0.15),
    "claim_rate": (0.25, 0.50, 0.75),
    "payout_usd": (2500.0, 5000.0, 7500.0),
}


def count_months_covered(trips: DataFrame) -> int:
    """Count the distinct monthly archives that the trips were loaded from."""
    return trips.agg(F.count_distinct("source_file")).first()[0]


def aggregate_trip_volumes(
    rides: DataFrame, months: int | None = None, **observed: str
) -> DataFrame:
    """Return one row of business case inputs: trip counts, mean premium and any `observed` SQL aggregates.

    Only rides with a premium are counted. If `months` is omitted, `rides` must hold the quotes for the whole
    trip log, and its monthly archives are counted in the same pass.
    """
    return rides.agg(
        *aliased_exprs(
            total_trips="count(premium_cents)",
            casual_trips=f"count(IF(member_casual = '{CASUAL}', premium_cents, NULL))",
            member_trips=f"count(IF(member_casual = '{MEMBER}', premium_cents, NULL))",
            avg_premium="avg(premium_cents) / 100",
            months=(
                "count(DISTINCT source_file)" if months is None else f"{int(months)}L"
            ),
            **observed,
        )
    )


def compute_economics(
    trip_volumes: DataFrame,
    assumptions: Assumptions = Assumptions(),
    vary: Mapping[str, Sequence[float]] | None = None,
) -> DataFrame:
    """Compute the annual metrics in dollars, alongside the assumptions used.

    `vary` maps assumptions to alternative values, producing one row per combination. Assumptions
    or metrics already present in `trip_volumes`, such as those observed in a pilot, are preserved.
    """
    assumed_values = asdict(assumptions)
    existing_columns = set(trip_volumes.columns)
    scenarios = trip_volumes.withColumns(
        {
            name: double(assumed_values[name])
            for name in assumed_values
            if name not in existing_columns
        }
    )
    for name, choices in (vary or {}).items():
        if name not in assumed_values:
            raise ValueError(
                f"{name!r} is not one of the assumptions {list(assumed_values)}"
            )
        scenarios = scenarios.withColumn(
            name, F.explode(F.array(*map(double, choices)))
        )
    return scenarios.select(
        "*",
        *aliased_exprs(
            **{
                name: FORMULAS[name]
                for name in FORMULAS
                if name not in existing_columns
            }
        ),
    )
