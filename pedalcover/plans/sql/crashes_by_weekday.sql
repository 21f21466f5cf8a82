-- Bicycle crashes per weekday.
SELECT day_of_week, ['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'][day_of_week] AS day_label,
       count(*) AS crash_count
FROM explore_crashes
WHERE is_bike_crash
GROUP BY day_of_week
