-- Distance ridden and crashes per kilometre in each 250-metre cell.
WITH fixes AS (
    SELECT * FROM ride_tracks
    WHERE latitude BETWEEN 40.4 AND 40.95 AND longitude BETWEEN -74.3 AND -73.6
    QUALIFY row_number() OVER (PARTITION BY ride_id, recorded_at ORDER BY latitude, longitude) = 1
), steps AS (
    SELECT *, lead(latitude) OVER w AS next_lat, lead(longitude) OVER w AS next_lng,
           (epoch_us(lead(recorded_at) OVER w) - epoch_us(recorded_at)) / 3.6e9 AS hours
    FROM fixes
    WINDOW w AS (PARTITION BY ride_id ORDER BY recorded_at)
), legs AS (
    SELECT ride_id, CAST(floor(6378137 * radians(longitude) / 250) AS BIGINT) AS cell_x,
           CAST(floor(6378137 * ln(tan(pi() / 4 + radians(latitude) / 2)) / 250) AS BIGINT) AS cell_y,
           2 * 6371 * asin(sqrt(pow(sin(radians(next_lat - latitude) / 2), 2)
               + cos(radians(latitude)) * cos(radians(next_lat)) * pow(sin(radians(next_lng - longitude) / 2), 2))) AS km,
           km / hours > 60 AS is_jump
    FROM steps
    WHERE hours IS NOT NULL
), ridden AS (
    SELECT cell_x, cell_y, count(*) FILTER (is_jump) AS jumps, count(DISTINCT ride_id) FILTER (NOT is_jump) AS rides,
           sum(km) FILTER (NOT is_jump) AS km
    FROM legs
    GROUP BY cell_x, cell_y
)
SELECT cell_x, cell_y, coalesce(jumps, 0) AS jump_count, coalesce(rides, 0) AS ride_count,
       coalesce(km, 0) AS ridden_km, coalesce(g.crash_count, 0) AS crash_count,
       coalesce(g.crash_count, 0) / nullif(km, 0) AS crashes_per_km
FROM ridden FULL JOIN crash_heat_grid g USING (cell_x, cell_y)
