-- The station risk table.
SELECT * EXCLUDE (amended, low_threshold, high_threshold, tier) FROM station_scores WHERE NOT amended
