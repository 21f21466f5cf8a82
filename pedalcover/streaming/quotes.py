"""Quote a premium for each ride as it starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pedalcover.operators.pricing import PricingModel
from pedalcover.sources.store import PendingSnapshot, TableStore
from pedalcover.streaming.running import commit_batches

_RIDE_START_COLUMNS = (
    "ride_id",
    "started_at",
    "start_station_id",
    "start_lat",
    "start_lng",
    "member_casual",
)
_QUOTE_COLUMN_TYPES = {
    "ride_id": "string",
    "start_station_id": "string",
    "started_at": "timestamp_ntz",
    "outcome": "string",
    "premium_usd": "double",
}


def quote_rides(
    trips: DataFrame, model: PricingModel, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append a quote for each incoming ride using a frozen pricing model.

    The query is stateless. Each micro-batch is priced as a static DataFrame, so rides from skewed
    stations are spread across tasks when the station table is too large to broadcast.
    """

    def append_quotes(pending: PendingSnapshot, batch_df: DataFrame) -> None:
        pending.append("quotes", model.quote(batch_df).select(*_QUOTE_COLUMN_TYPES))

    return commit_batches(
        trips.select(*_RIDE_START_COLUMNS), folder, append_quotes, every
    )


def read_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the quotes from all committed batches."""
    store = TableStore(spark, folder)
    if store.exists():
        return store.read("quotes")
    return spark.createDataFrame(
        [], ", ".join(f"{name} {dtype}" for name, dtype in _QUOTE_COLUMN_TYPES.items())
    )
