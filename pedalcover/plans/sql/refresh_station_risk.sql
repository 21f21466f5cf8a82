-- Each station before and after the amendments.
SELECT station_id,
       b.accident_count AS accident_count_before, a.accident_count AS accident_count_after,
       b.risk_score AS risk_score_before, a.risk_score AS risk_score_after,
       b.tier AS tier_before, a.tier AS tier_after
FROM station_scores b JOIN station_scores a USING (station_id)
WHERE a.amended AND NOT b.amended
