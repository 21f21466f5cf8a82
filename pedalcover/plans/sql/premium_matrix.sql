-- The mean premium by hour and weekday.
SELECT hour_of_day,
       max(avg_premium) FILTER (day_of_week = 1) AS mon,
       max(avg_premium) FILTER (day_of_week = 2) AS tue,
       max(avg_premium) FILTER (day_of_week = 3) AS wed,
       max(avg_premium) FILTER (day_of_week = 4) AS thu,
       max(avg_premium) FILTER (day_of_week = 5) AS fri,
       max(avg_premium) FILTER (day_of_week = 6) AS sat,
       max(avg_premium) FILTER (day_of_week = 7) AS sun
FROM factor_decomposition
WHERE hour_of_day IS NOT NULL
GROUP BY hour_of_day
