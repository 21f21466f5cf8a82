-- Exposure per station once every amendment has arrived.
SELECT station_id, accident_count, bike_accident_count, cyclist_injuries, total_injuries
FROM station_scores
WHERE amended
