-- Trips between known stations, with their part in the destination risk.
SELECT start_station_id, end_station_id, count(*) AS trip_count,
       count(*) / sum(count(*)) OVER (PARTITION BY start_station_id) AS share,
       local_risk_score AS end_risk, share * local_risk_score AS contribution
FROM trips JOIN score_stations ON station_id = end_station_id
WHERE start_station_id IN (SELECT station_id FROM build_stations)
GROUP BY start_station_id, end_station_id, local_risk_score
