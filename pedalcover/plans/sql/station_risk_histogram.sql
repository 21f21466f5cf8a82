-- Blended scores in 30 equal bins.
WITH extent AS (
    SELECT min(risk_score) - pad AS lo, max(risk_score) + pad AS hi
    FROM (SELECT *, if(round(min(risk_score) OVER (), 9) = round(max(risk_score) OVER (), 9), 0.5e0, 0) AS pad
          FROM score_stations)
    GROUP BY pad
), binned AS (
    SELECT least(30, 1 + floor(round(30 * (risk_score - lo) / (hi - lo), 9))) AS place
    FROM score_stations JOIN extent ON true
)
SELECT CAST(n AS INT) AS bin_no, lo + (n - 1) * (hi - lo) / 30 AS bin_low,
       lo + n * (hi - lo) / 30 AS bin_high, (SELECT count(*) FROM binned WHERE place = n) AS station_count
FROM range(1, 31) bins(n) LEFT JOIN extent ON true
