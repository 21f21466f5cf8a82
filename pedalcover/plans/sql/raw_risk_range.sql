-- The frozen range of raw risk; the span is null if there is none.
SELECT min(trip_risk_raw) AS lo, nullif(max(trip_risk_raw) - min(trip_risk_raw), 0) AS span
FROM priced_trips
