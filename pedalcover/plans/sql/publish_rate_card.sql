-- The premium for every station, hour, weekday and published rider type.
SELECT station_id, hour_of_day, day_of_week, member_casual, trip_risk_raw,
       floor(100 * least(2e0, greatest(0.5e0, 0.5 + 1.5 * score)) + 0.5 + 1e-7) / 100 AS premium_usd
FROM (
    SELECT station_id, hour_of_day, day_of_week, member_casual,
           risk_score * coalesce(temporal_multiplier, 1) * coalesce(rider_multiplier, 1) AS trip_risk_raw,
           coalesce((trip_risk_raw - lo) / span, 0) AS score
    FROM score_stations
    JOIN temporal_multipliers ON true
    JOIN rider_multipliers ON member_casual IN ('casual', 'member')
    JOIN raw_risk_range ON true
)
