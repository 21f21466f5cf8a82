-- Bicycle crashes per hour.
SELECT hour_of_day, count(*) AS crash_count
FROM explore_crashes
WHERE is_bike_crash AND hour_of_day IS NOT NULL
GROUP BY hour_of_day
