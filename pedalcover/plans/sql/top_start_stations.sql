-- The 20 busiest start names.
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, start_station_name NULLS LAST) AS INT) AS rank_no,
       start_station_name, count(*) AS trip_count
FROM explore_trips
GROUP BY start_station_name
QUALIFY rank_no <= 20
