-- Observed against assumed opt-in.
SELECT tier, if(hour_of_day < 10, 'early', 'rest') AS daypart, member_casual, count(*) AS trip_count,
       count(cover.ride_id) AS insured_trips, count(cover.ride_id) / count(*) AS opt_in_rate,
       CASE member_casual WHEN 'casual' THEN 0.3e0 WHEN 'member' THEN 0.1e0 END AS assumed_rate,
       opt_in_rate / assumed_rate AS rate_ratio
FROM priced_trips t
LEFT JOIN (SELECT DISTINCT ride_id FROM ride_policies) cover ON cover.ride_id = t.ride_id
WHERE started_at IS NOT NULL
GROUP BY 1, 2, 3
