-- Each mean as an hour by weekday matrix.
SELECT measure, hour_of_day,
       max(v) FILTER (day_of_week = 1) AS mon,
       max(v) FILTER (day_of_week = 2) AS tue,
       max(v) FILTER (day_of_week = 3) AS wed,
       max(v) FILTER (day_of_week = 4) AS thu,
       max(v) FILTER (day_of_week = 5) AS fri,
       max(v) FILTER (day_of_week = 6) AS sat,
       max(v) FILTER (day_of_week = 7) AS sun
FROM (SELECT *, unnest(['avg_station_risk', 'avg_temporal', 'avg_rider', 'avg_premium']) AS measure,
             unnest([avg_station_risk, avg_temporal, avg_rider, avg_premium]) AS v
      FROM factor_decomposition)
WHERE hour_of_day IS NOT NULL
GROUP BY measure, hour_of_day
