-- The greatest filing of each ride, with both ends matched by ID, by alias or by trying every station.
WITH filings AS (
    SELECT * REPLACE (nullif(start_lat, 'nan') AS start_lat, nullif(start_lng, 'nan') AS start_lng,
                      nullif(end_lat, 'nan') AS end_lat, nullif(end_lng, 'nan') AS end_lng),
           row_number() OVER () AS row_no
    FROM parsed_trips
), rides AS MATERIALIZED (
    SELECT *, count(*) OVER ride AS filing_count
    FROM filings
    WINDOW ride AS (PARTITION BY ride_id, CASE WHEN ride_id IS NULL THEN row_no END)
    QUALIFY filing_count = row_number() OVER (
        ride ORDER BY source_file NULLS FIRST, ended_at NULLS FIRST, rideable_type NULLS FIRST, started_at NULLS FIRST,
            start_station_name NULLS FIRST, start_station_id NULLS FIRST, end_station_name NULLS FIRST,
            end_station_id NULLS FIRST, start_lat NULLS FIRST, start_lng NULLS FIRST, end_lat NULLS FIRST,
            end_lng NULLS FIRST, member_casual NULLS FIRST)
), ends AS (
    SELECT row_no, true AS is_start, start_station_id AS own_id, start_lat AS lat, start_lng AS lng FROM rides
    UNION ALL
    SELECT row_no, false, end_station_id, end_lat, end_lng FROM rides
), nearest AS (
    SELECT row_no, is_start, first(station_id ORDER BY distance, station_id) AS nearest_id
    FROM (
        SELECT row_no, is_start, station_id, sqrt(
            (6378137 * radians(lng) - x) ** 2 + (6378137 * ln(tan(pi() / 4 + radians(lat) / 2)) - y) ** 2) AS distance
        FROM projected_stations, ends
        WHERE lat BETWEEN 40.4 AND 40.95 AND lng BETWEEN -74.3 AND -73.6
    )
    WHERE distance < 250
    GROUP BY row_no, is_start
), matched AS (
    SELECT row_no, is_start, coalesce(station_id, nearest_id) AS station,
           CASE WHEN station_id = own_id THEN 'id' WHEN station_id IS NOT NULL THEN 'alias'
                WHEN nearest_id IS NOT NULL THEN 'nearest' ELSE 'none' END AS rule
    FROM ends LEFT JOIN nearest USING (row_no, is_start) LEFT JOIN station_aliases ON own_id = start_station_id
)
SELECT ride_id, source_file, started_at, ended_at, member_casual, filing_count,
       s.station AS start_station, s.rule AS start_match, e.station AS end_station, e.rule AS end_match
FROM rides JOIN matched s USING (row_no) JOIN matched e USING (row_no)
WHERE s.is_start AND NOT e.is_start
