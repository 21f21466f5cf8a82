-- Every station's exposure, scores and tier, from the reported and from the amended crashes.
WITH exposure AS (
    SELECT s.amended, s.station_id, s.name, s.latitude, s.longitude,
           count(p.collision_id) AS accident_count,
           count(*) FILTER (p.is_bike_narrow) AS bike_accident_count,
           CAST(coalesce(sum(p.cyclist_casualties), 0) AS BIGINT) AS cyclist_injuries,
           CAST(coalesce(sum(p.persons_injured), 0) AS BIGINT) AS total_injuries
    FROM (SELECT *, unnest([false, true]) AS amended FROM build_stations) s
    LEFT JOIN nearby_crashes p
           ON p.station_id = s.station_id AND p.amended = s.amended AND year(p.crash_dt) = 2025
    GROUP BY ALL
), own AS (
    SELECT *,
       coalesce(cyclist_injuries / nullif(bike_accident_count, 0), 0) AS bike_severity,
       coalesce(total_injuries / nullif(accident_count, 0), 0) AS severity_score,
       coalesce(bike_accident_count / nullif(accident_count, 0), 0) AS bike_accident_rate,
       greatest(0.1e0,
           0.4 * coalesce((bike_accident_count - min(bike_accident_count) OVER w)
                      / nullif(max(bike_accident_count) OVER w - min(bike_accident_count) OVER w, 0), 0)
           + 0.4 * coalesce((cyclist_injuries - min(cyclist_injuries) OVER w)
                      / nullif(max(cyclist_injuries) OVER w - min(cyclist_injuries) OVER w, 0), 0)
           + 0.2 * coalesce((accident_count - min(accident_count) OVER w)
                      / nullif(max(accident_count) OVER w - min(accident_count) OVER w, 0), 0)
       ) AS local_risk_score
    FROM exposure
    WINDOW w AS (PARTITION BY amended)
), destinations AS (
    SELECT e.amended, t.start_station_id AS station_id, avg(e.local_risk_score) AS end_risk
    FROM trips t JOIN own e ON e.station_id = t.end_station_id
    GROUP BY ALL
), blended AS (
    SELECT own.*, coalesce(end_risk, local_risk_score) AS destination_risk_score,
           0.7 * local_risk_score + 0.3 * destination_risk_score AS risk_score
    FROM own LEFT JOIN destinations USING (amended, station_id)
)
SELECT *,
       quantile_cont(risk_score, 0.25) OVER (PARTITION BY amended) AS low_threshold,
       quantile_cont(risk_score, 0.75) OVER (PARTITION BY amended) AS high_threshold,
       CASE WHEN round(risk_score, 9) < round(low_threshold, 9) THEN 'Low'
            WHEN round(risk_score, 9) < round(high_threshold, 9) THEN 'Medium'
            ELSE 'High' END AS tier
FROM blended
