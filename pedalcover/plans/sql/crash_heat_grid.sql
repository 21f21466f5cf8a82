-- Bicycle crashes per 250-metre cell.
SELECT cell_x, cell_y,
       degrees(2 * atan(exp((cell_y + 0.5e0) * 250 / 6378137)) - pi() / 2) AS centre_lat,
       degrees((cell_x + 0.5e0) * 250 / 6378137) AS centre_lng,
       count(*) AS crash_count, CAST(sum(cyclist_casualties) AS BIGINT) AS cyclist_casualties
FROM (
    SELECT *, CAST(floor(x / 250) AS BIGINT) AS cell_x, CAST(floor(y / 250) AS BIGINT) AS cell_y
    FROM model_crashes
    WHERE is_bike_crash
)
GROUP BY cell_x, cell_y
