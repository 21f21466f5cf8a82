-- Each station's hourly profile beside the city's.
SELECT station_id, hour_of_day, crash_count,
       crash_count / nullif(avg(crash_count) OVER w, 0) AS station_multiplier, city_multiplier,
       crash_count > 0 AND crash_count = max(crash_count) OVER w AS is_peak
FROM (
    SELECT s.station_id, h.hour_of_day, h.city_multiplier, count(p.crash_dt) AS crash_count
    FROM build_stations s
    JOIN (SELECT hour_of_day, avg(temporal_multiplier) AS city_multiplier
          FROM temporal_multipliers GROUP BY hour_of_day) h ON true
    LEFT JOIN nearby_crashes p
           ON p.station_id = s.station_id AND p.hour_of_day = h.hour_of_day
          AND NOT p.amended AND p.is_bike_crash AND year(p.crash_dt) = 2025
    GROUP BY ALL
)
WINDOW w AS (PARTITION BY station_id)
