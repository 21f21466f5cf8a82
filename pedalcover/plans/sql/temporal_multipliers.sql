-- Bicycle crashes per hour and weekday over the mean of all 168 cells.
SELECT CAST(n % 24 AS INT) AS hour_of_day, CAST(n // 24 + 1 AS INT) AS day_of_week,
       count(c.crash_dt) AS accident_count,
       count(c.crash_dt) / nullif(avg(count(c.crash_dt)) OVER (), 0) AS temporal_multiplier
FROM range(168) cells(n)
LEFT JOIN model_crashes c ON c.is_bike_crash AND n = 24 * (isodow(c.crash_dt) - 1) + hour(c.crash_dt)
GROUP BY n
