-- Trips of 1 to 180 minutes with both ends located.
SELECT * EXCLUDE (source_file, has_start, has_coordinates),
       CAST(member_casual = 'casual' AS INT) AS is_casual
FROM parsed_trips
WHERE duration_min BETWEEN 1 AND 180 AND has_coordinates
