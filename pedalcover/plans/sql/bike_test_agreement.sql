-- Crashes and casualties per outcome of the three bicycle tests.
SELECT has_bike_vehicle, is_bike_narrow, is_bike_crash, count(*) AS crash_count,
       count(*) / sum(count(*)) OVER () AS share,
       CAST(sum(cyclist_casualties) AS BIGINT) AS cyclist_casualties
FROM model_crashes
GROUP BY has_bike_vehicle, is_bike_narrow, is_bike_crash
