"""Reconcile policy sales and report the revenue share owed to the bike-share operator."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcover.config import Assumptions
from pedalcover.jobs.layout import Output
from pedalcover.operators.accounts import MATCHED, reconcile_sales, revenue_statement
from pedalcover.operators.pricing import PricingModel
from pedalcover.sources.store import Snapshot


def reconcile_policies(
    policies: DataFrame,
    trips: DataFrame,
    model: PricingModel,
    output_dir: str,
    partner_rate: float = Assumptions.partner_rate,
) -> Snapshot:
    """Overwrite `policies`, `quarantine` (policies that fail reconciliation) and the monthly `statement`."""
    with Output.RECONCILED_SALES.store(
        policies.sparkSession, output_dir
    ).commit() as pending:
        table_builders = {
            "quarantine": lambda reconciled: reconciled.filter(
                F.col("outcome") != MATCHED
            ),
            "statement": partial(revenue_statement, partner_rate=partner_rate),
        }
        pending.derive(
            pending.replace("policies", reconcile_sales(policies, trips, model)),
            table_builders,
        )
        pending.figures = {
            name: pending.stored_rows(name) for name in ("policies", "quarantine")
        }
    return pending
