-- How far blending moves the scores.
SELECT avg(lift) AS mean_lift, max(lift) AS max_lift, min(lift) AS min_lift,
       count(*) FILTER (round(lift, 9) > 0.05) AS stations_lifted,
       count(*) FILTER (round(lift, 9) < -0.05) AS stations_reduced
FROM (SELECT risk_score - local_risk_score AS lift FROM score_stations)
