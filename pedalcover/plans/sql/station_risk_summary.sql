-- The distributions of the local and blended scores.
SELECT score, count(v) AS station_count, avg(v) AS mean_score, stddev_samp(v) AS std_score,
       min(v) AS min_score, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
       quantile_cont(v, 0.75) AS p75, max(v) AS max_score,
       count(*) FILTER (is_high) AS high_risk_count,
       count(*) FILTER (is_high) / nullif(count(v), 0) AS high_risk_share
FROM (
    SELECT *, round(v, 9) > round(quantile_cont(v, 0.75) OVER (PARTITION BY score), 9) AS is_high
    FROM (SELECT unnest(['local', 'blended']) AS score, unnest([local_risk_score, risk_score]) AS v
          FROM (SELECT 1) LEFT JOIN score_stations ON true)
)
GROUP BY score
