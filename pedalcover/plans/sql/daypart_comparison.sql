-- Unweighted means of the cells of the early hours and of the rest.
SELECT daypart, avg(avg_station_risk) AS avg_station_risk, avg(avg_temporal) AS avg_temporal,
       avg(avg_rider) AS avg_rider, avg(avg_premium) AS avg_premium,
       CAST(coalesce(sum(trip_count), 0) AS BIGINT) AS trip_count
FROM (VALUES ('early', 0, 9), ('rest', 10, 23)) parts(daypart, first_hour, last_hour)
LEFT JOIN factor_decomposition ON hour_of_day BETWEEN first_hour AND last_hour
GROUP BY daypart
