-- Thirty hops of blending, which is the fixed point to machine precision.
WITH RECURSIVE hops AS (
    SELECT 0 AS hop, station_id, local_risk_score AS score FROM score_stations
    UNION ALL
    SELECT own.hop + 1, s.station_id,
           0.7 * s.local_risk_score + 0.3 * coalesce(sum(f.share * reached.score), s.local_risk_score)
    FROM hops own
    JOIN score_stations s ON s.station_id = own.station_id
    LEFT JOIN station_flows f ON f.start_station_id = s.station_id
    LEFT JOIN hops reached ON reached.station_id = f.end_station_id
    WHERE own.hop < 30
    GROUP BY own.hop, s.station_id, s.local_risk_score
)
SELECT station_id, local_risk_score, risk_score, score AS network_risk_score
FROM score_stations JOIN hops USING (station_id)
WHERE hop = 30
