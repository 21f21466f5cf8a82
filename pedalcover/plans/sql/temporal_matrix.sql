-- The temporal multipliers by hour, with their range.
SELECT hour_of_day,
       max(temporal_multiplier) FILTER (day_of_week = 1) AS mon,
       max(temporal_multiplier) FILTER (day_of_week = 2) AS tue,
       max(temporal_multiplier) FILTER (day_of_week = 3) AS wed,
       max(temporal_multiplier) FILTER (day_of_week = 4) AS thu,
       max(temporal_multiplier) FILTER (day_of_week = 5) AS fri,
       max(temporal_multiplier) FILTER (day_of_week = 6) AS sat,
       max(temporal_multiplier) FILTER (day_of_week = 7) AS sun,
       min(min(temporal_multiplier)) OVER () AS min_multiplier,
       max(max(temporal_multiplier)) OVER () AS max_multiplier
FROM temporal_multipliers
GROUP BY hour_of_day
