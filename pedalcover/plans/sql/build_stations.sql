-- One station per name.
SELECT name, station_id, median(latitude) AS latitude, median(longitude) AS longitude
FROM station_aliases
GROUP BY name, station_id
