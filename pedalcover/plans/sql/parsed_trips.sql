-- Every trip with parsed times, its duration, its calendar parts and its usability.
SELECT *,
       trunc((epoch_us(ended_at) - epoch_us(started_at)) / 1e6) / 60 AS duration_min,
       CAST(hour(started_at) AS INT) AS hour_of_day,
       CAST(isodow(started_at) AS INT) AS day_of_week,
       CAST(month(started_at) AS INT) AS month,
       coalesce(start_station_id IS NOT NULL AND NOT isnan(start_lat) AND NOT isnan(start_lng), false)
           AS has_start,
       coalesce(NOT (isnan(start_lat) OR isnan(start_lng) OR isnan(end_lat) OR isnan(end_lng)), false)
           AS has_coordinates
FROM (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(started_at, '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}(\.\d+)?')
             THEN try_cast(started_at AS TIMESTAMP) END AS started_at,
        CASE WHEN regexp_full_match(ended_at, '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}(\.\d+)?')
             THEN try_cast(ended_at AS TIMESTAMP) END AS ended_at)
    FROM trips
)
