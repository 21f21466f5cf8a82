-- Summer and winter bicycle crashes near each station.
SELECT s.station_id,
       count(*) FILTER (month(crash_dt) IN (6, 7, 8)) AS summer_crashes,
       count(*) FILTER (month(crash_dt) IN (12, 1, 2)) AS winter_crashes,
       count(crash_dt) AS all_crashes, count(DISTINCT year(crash_dt)) AS years_with_crashes,
       summer_crashes / nullif(winter_crashes, 0) AS summer_winter_ratio
FROM build_stations s
LEFT JOIN nearby_crashes p ON p.station_id = s.station_id AND NOT p.amended AND p.is_bike_crash
GROUP BY s.station_id
