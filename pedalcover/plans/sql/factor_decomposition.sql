-- Mean factors and premium per hour and weekday.
SELECT hour_of_day, day_of_week, avg(start_station_risk_score) AS avg_station_risk,
       avg(temporal_multiplier) AS avg_temporal, avg(rider_multiplier) AS avg_rider,
       avg(premium_usd) AS avg_premium, count(*) AS trip_count
FROM priced_trips
GROUP BY hour_of_day, day_of_week
