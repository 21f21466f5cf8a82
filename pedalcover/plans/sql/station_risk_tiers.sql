-- Stations with their tier and map marker.
SELECT station_id, name, latitude, longitude, risk_score, local_risk_score, destination_risk_score,
       accident_count, bike_accident_rate, low_threshold, high_threshold, tier,
       CASE tier WHEN 'Low' THEN '#2ecc71' WHEN 'Medium' THEN '#f39c12' ELSE '#e74c3c' END AS colour,
       6 + 10 * risk_score AS marker_radius
FROM station_scores
WHERE NOT amended
