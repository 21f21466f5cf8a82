-- Bicycle crashes per hour in each kind of weather, over those of the year.
SELECT *, bike_crashes / hour_count / nullif(sum(bike_crashes) OVER () / 8760, 0) AS weather_multiplier
FROM (
    SELECT is_wet, is_freezing, count(DISTINCT hour_start) AS hour_count, count(crash_dt) AS bike_crashes
    FROM hourly_weather
    LEFT JOIN model_crashes ON is_bike_crash AND date_trunc('hour', crash_dt) = hour_start
    GROUP BY is_wet, is_freezing
)
