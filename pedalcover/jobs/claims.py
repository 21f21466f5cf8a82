"""Build prefilled intake records for claims handlers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pedalcover.jobs.layout import Output
from pedalcover.operators.pilot import build_claim_intake_records
from pedalcover.sources.store import Snapshot


def prefill_intake(
    claims: DataFrame,
    policies: DataFrame,
    trips: DataFrame,
    tracks: DataFrame,
    output_dir: str,
) -> Snapshot:
    """Overwrite `intake` with each claim's trip context, so riders are not asked for data already on record."""
    with Output.CLAIM_INTAKE.store(claims.sparkSession, output_dir).commit() as txn:
        txn.replace(
            "intake", build_claim_intake_records(claims, policies, trips, tracks)
        )
        txn.figures = {"claims": txn.stored_rows("intake")}
    return txn
