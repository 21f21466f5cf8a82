-- Cumulative shares of stations, crashes and casualties.
SELECT station_id, CAST(row_number() OVER w AS INT) AS rank_no, accident_count,
       row_number() OVER w / count(*) OVER () AS station_share,
       sum(accident_count) OVER w / nullif(sum(accident_count) OVER (), 0) AS exposure_share,
       sum(cyclist_injuries) OVER w / nullif(sum(cyclist_injuries) OVER (), 0) AS casualty_share
FROM score_stations
WINDOW w AS (ORDER BY accident_count DESC, station_id)
