-- The priced trips.
SELECT ride_id, started_at, start_station_id, member_casual, hour_of_day, day_of_week,
       start_station_risk_score, start_bike_severity, start_bike_accident_rate,
       temporal_multiplier, rider_multiplier, trip_risk_raw, trip_risk_score, premium_usd
FROM priced_trips
