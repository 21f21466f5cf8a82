-- The year's bicycle crashes and their victims.
SELECT count(*) AS bike_crashes,
       CAST(coalesce(sum(cyclists_injured), 0) AS BIGINT) AS cyclists_injured,
       CAST(coalesce(sum(cyclists_killed), 0) AS BIGINT) AS cyclists_killed
FROM explore_crashes
WHERE is_bike_crash
