-- Local scores for each year of the crash history.
WITH exposure AS (
    SELECT s.station_id, crash_year,
           count(p.collision_id) AS accident_count,
           count(*) FILTER (p.is_bike_narrow) AS bike_accident_count,
           CAST(coalesce(sum(p.cyclist_casualties), 0) AS BIGINT) AS cyclist_injuries
    FROM build_stations s
    JOIN (SELECT DISTINCT CAST(year(crash_dt) AS INT) AS crash_year FROM flagged_crashes
          WHERE NOT amended AND in_box AND crash_dt IS NOT NULL) ON true
    LEFT JOIN nearby_crashes p
           ON p.station_id = s.station_id AND NOT p.amended AND year(p.crash_dt) = crash_year
    GROUP BY ALL
), scored AS (
    SELECT *,
       greatest(0.1e0,
           0.4 * coalesce((bike_accident_count - min(bike_accident_count) OVER w)
                      / nullif(max(bike_accident_count) OVER w - min(bike_accident_count) OVER w, 0), 0)
           + 0.4 * coalesce((cyclist_injuries - min(cyclist_injuries) OVER w)
                      / nullif(max(cyclist_injuries) OVER w - min(cyclist_injuries) OVER w, 0), 0)
           + 0.2 * coalesce((accident_count - min(accident_count) OVER w)
                      / nullif(max(accident_count) OVER w - min(accident_count) OVER w, 0), 0)
       ) AS local_risk_score
    FROM exposure
    WINDOW w AS (PARTITION BY crash_year)
)
SELECT s.*, p.local_risk_score AS previous_score
FROM scored s LEFT JOIN scored p ON p.station_id = s.station_id AND p.crash_year = s.crash_year - 1
