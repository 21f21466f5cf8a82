-- Bicycle crashes per borough.
SELECT coalesce(borough, 'UNKNOWN') AS borough, count(*) AS crash_count
FROM explore_crashes
WHERE is_bike_crash
GROUP BY 1
