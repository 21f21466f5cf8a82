-- One row per ride and crash near it.
SELECT ride_id, collision_id, crash_dt, bool_or(is_start) AS at_start, bool_or(NOT is_start) AS at_end
FROM endpoint_matches
WHERE ride_id IS NOT NULL
GROUP BY ride_id, collision_id, crash_dt
