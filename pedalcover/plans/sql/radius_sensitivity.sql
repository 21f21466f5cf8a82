-- Local scores for each metric and radius.
WITH distances AS (
    SELECT s.station_id, c.collision_id, c.is_bike_narrow, c.cyclist_casualties,
           sqrt(pow(s.x - c.x, 2) + pow(s.y - c.y, 2)) AS mercator_m,
           CASE WHEN isfinite(s.longitude) THEN 2 * 6371000 * asin(sqrt(least(1, greatest(0,
               pow(sin(radians(c.latitude - s.latitude) / 2), 2)
               + cos(radians(s.latitude)) * cos(radians(c.latitude))
                 * pow(sin(radians(c.longitude - s.longitude) / 2), 2))))) END AS ground_m
    FROM projected_stations s
    JOIN model_crashes c ON c.latitude > s.latitude - 0.005 AND c.latitude < s.latitude + 0.005
), exposure AS (
    SELECT s.station_id, metric, radius_m,
           count(p.collision_id) AS accident_count,
           count(*) FILTER (p.is_bike_narrow) AS bike_accident_count,
           CAST(coalesce(sum(p.cyclist_casualties), 0) AS BIGINT) AS cyclist_injuries
    FROM (SELECT *, unnest([100, 250, 500]) AS radius_m
          FROM (SELECT station_id, unnest(['mercator', 'ground']) AS metric FROM build_stations)) s
    LEFT JOIN distances p
           ON p.station_id = s.station_id AND if(metric = 'ground', ground_m, mercator_m) < radius_m
    GROUP BY ALL
)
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
WINDOW w AS (PARTITION BY metric, radius_m)
