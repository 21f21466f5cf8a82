-- IDs grouped by the transitive closure of sharing a name.
WITH RECURSIVE shown AS (
    SELECT start_station_id AS id, start_station_name AS name FROM trips WHERE id IS NOT NULL
    UNION
    SELECT end_station_id AS id, end_station_name FROM trips WHERE id IS NOT NULL
), reach AS (
    SELECT id, id AS other FROM shown
    UNION
    SELECT r.id, b.id FROM reach r JOIN shown a ON a.id = r.other JOIN shown b ON b.name = a.name
)
SELECT r.id AS station_id, min(r.other) AS group_id, count(DISTINCT r.other) AS id_count,
       count(DISTINCT s.name) AS name_count
FROM reach r JOIN shown s ON s.id = r.other
GROUP BY r.id
