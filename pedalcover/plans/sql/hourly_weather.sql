-- Both weather flags for every hour of the year.
SELECT hour_start,
       bool_or(precipitation_mm > 0) FILTER (NOT isnan(precipitation_mm)) AS is_wet,
       bool_or(temperature_c <= 0) FILTER (NOT isnan(temperature_c)) AS is_freezing
FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 HOUR) year_hours(hour_start)
LEFT JOIN weather_hours ON date_trunc('hour', observed_at) = hour_start
GROUP BY hour_start
