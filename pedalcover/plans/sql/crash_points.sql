-- Geocoded crashes in Web-Mercator metres.
SELECT collision_id, latitude, longitude, 6378137 * radians(longitude) AS x,
       CASE WHEN abs(latitude) < 90 THEN 6378137 * ln(tan(pi() / 4 + radians(latitude) / 2)) END AS y
FROM crashes
WHERE isfinite(latitude) AND isfinite(longitude) AND latitude <> 0 AND longitude <> 0
