-- The ten highest blended scores.
SELECT CAST(row_number() OVER (ORDER BY round(risk_score, 9) DESC, station_id) AS INT) AS rank_no,
       station_id, name, bike_accident_count, cyclist_injuries, bike_severity, accident_count, risk_score
FROM score_stations
QUALIFY rank_no <= 10
