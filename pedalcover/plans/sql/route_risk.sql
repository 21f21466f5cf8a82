-- Crashes in the cells that each tracked ride visits.
WITH visits AS (
    SELECT DISTINCT ride_id, floor(6378137 * radians(longitude) / 250) AS cell_x,
           floor(6378137 * ln(tan(pi() / 4 + radians(latitude) / 2)) / 250) AS cell_y
    FROM ride_tracks
    WHERE latitude BETWEEN 40.4 AND 40.95 AND longitude BETWEEN -74.3 AND -73.6
)
SELECT ride_id, count(v.cell_x) AS cells_visited,
       CAST(coalesce(sum(crash_count), 0) AS BIGINT) AS route_crashes,
       CAST(coalesce(sum(cyclist_casualties), 0) AS BIGINT) AS route_casualties,
       coalesce(max(crash_count), 0) AS worst_cell_crashes,
       route_crashes / nullif(cells_visited, 0) AS crashes_per_cell
FROM (SELECT DISTINCT ride_id FROM ride_tracks)
LEFT JOIN visits v USING (ride_id)
LEFT JOIN crash_heat_grid g ON g.cell_x = v.cell_x AND g.cell_y = v.cell_y
GROUP BY ride_id
