-- Each station with the timed crashes of any year within 250 Web-Mercator metres.
SELECT s.station_id, c.*, sqrt(pow(s.x - c.x, 2) + pow(s.y - c.y, 2)) AS distance_m
FROM projected_stations s
JOIN flagged_crashes c ON c.x > s.x - 251 AND c.x < s.x + 251
WHERE c.crash_dt IS NOT NULL AND distance_m < 250
