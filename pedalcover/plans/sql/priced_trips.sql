-- Every priced trip with all its own columns, its factors and its premium.
SELECT *,
       coalesce((trip_risk_raw - min(trip_risk_raw) OVER ())
                / nullif(max(trip_risk_raw) OVER () - min(trip_risk_raw) OVER (), 0), 0) AS trip_risk_score,
       floor(100 * least(2e0, greatest(0.5e0, 0.5 + 1.5 * trip_risk_score)) + 0.5 + 1e-7) / 100
           AS premium_usd
FROM (
    SELECT t.*, s.tier, s.risk_score AS start_station_risk_score, s.bike_severity AS start_bike_severity,
           s.bike_accident_rate AS start_bike_accident_rate,
           coalesce(w.temporal_multiplier, 1) AS temporal_multiplier,
           coalesce(r.rider_multiplier, 1) AS rider_multiplier,
           s.risk_score * coalesce(w.temporal_multiplier, 1) * coalesce(r.rider_multiplier, 1)
               AS trip_risk_raw
    FROM station_trips t
    JOIN station_scores s ON s.station_id = t.start_station_id AND NOT s.amended
    LEFT JOIN temporal_multipliers w USING (hour_of_day, day_of_week)
    LEFT JOIN rider_multipliers r ON r.member_casual IS NOT DISTINCT FROM t.member_casual
)
