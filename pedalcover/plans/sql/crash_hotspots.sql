-- Dense cells grouped by the transitive closure of touching.
WITH RECURSIVE dense AS (
    SELECT *, (SELECT count(*) FROM projected_stations
               WHERE floor(x / 250) = cell_x AND floor(y / 250) = cell_y) AS stations
    FROM crash_heat_grid
    WHERE crash_count >= (SELECT list_sort(list(crash_count))[(9 * count(*) + 9) // 10]
                          FROM crash_heat_grid)
), reach AS (
    SELECT cell_x, cell_y, cell_x AS to_x, cell_y AS to_y FROM dense
    UNION
    SELECT r.cell_x, r.cell_y, d.cell_x, d.cell_y
    FROM reach r JOIN dense d ON abs(d.cell_x - r.to_x) <= 1 AND abs(d.cell_y - r.to_y) <= 1
), corners AS (
    SELECT cell_x, cell_y, min([to_x, to_y]) AS corner FROM reach GROUP BY cell_x, cell_y
)
SELECT corner[1] AS cell_x, corner[2] AS cell_y, count(*) AS cell_count,
       CAST(sum(d.crash_count) AS BIGINT) AS crash_count,
       CAST(sum(d.cyclist_casualties) AS BIGINT) AS cyclist_casualties,
       sum(d.cyclist_casualties) / sum(d.crash_count) AS severity,
       CAST(sum(stations) AS BIGINT) AS station_count
FROM dense d JOIN corners USING (cell_x, cell_y)
GROUP BY corner
