-- Trips left after each filter of each consumer.
SELECT *, lag(rows_kept) OVER w - rows_kept AS rows_removed,
       (lag(rows_kept) OVER w - rows_kept) / nullif(lag(rows_kept) OVER w, 0) AS removed_share
FROM (
    SELECT unnest(['exploration', 'flows', 'pricing']) AS consumer, 0 AS step_no, 'loaded' AS step,
           (SELECT count(*) FROM trips) AS rows_kept
    UNION ALL
    SELECT 'exploration', 1, 'duration', count(*) FROM parsed_trips WHERE duration_min BETWEEN 1 AND 180
    UNION ALL
    SELECT 'exploration', 2, 'coordinates', count(*) FROM explore_trips
    UNION ALL
    SELECT 'flows', 1, 'both_ids', count(start_station_id || end_station_id) FROM trips
    UNION ALL
    SELECT 'flows', 2, 'known_stations', count(*) FROM trips
    WHERE start_station_id IN (SELECT station_id FROM build_stations)
      AND end_station_id IN (SELECT station_id FROM build_stations)
    UNION ALL
    SELECT 'pricing', 1, 'start_present', count(*) FROM parsed_trips WHERE has_start
    UNION ALL
    SELECT 'pricing', 2, 'known_station', count(*) FROM station_trips
)
WINDOW w AS (PARTITION BY consumer ORDER BY step_no)
