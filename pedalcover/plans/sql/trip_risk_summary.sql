-- The trip risk score per rider type and in total.
SELECT grouping(member_casual) = 1 AS is_total, member_casual, count(*) AS trip_count,
       avg(trip_risk_score) AS mean_score, stddev_samp(trip_risk_score) AS std_score,
       quantile_cont(trip_risk_score, 0.25) AS p25, quantile_cont(trip_risk_score, 0.5) AS p50,
       quantile_cont(trip_risk_score, 0.75) AS p75
FROM priced_trips
GROUP BY ROLLUP (member_casual)
