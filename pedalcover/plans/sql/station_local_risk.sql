-- Exposure, severity and local score per station.
SELECT * EXCLUDE (name, latitude, longitude, destination_risk_score, risk_score) FROM score_stations
