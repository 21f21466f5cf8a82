-- Each rider type's trips over the weekdays.
SELECT s.day_of_week, ['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'][s.day_of_week] AS day_label,
       r.member_casual, count(t.day_of_week) AS trip_count,
       count(t.day_of_week) / sum(count(t.day_of_week)) OVER (PARTITION BY r.member_casual) AS share
FROM (SELECT DISTINCT day_of_week FROM explore_trips) s
JOIN (SELECT DISTINCT member_casual FROM explore_trips) r ON true
LEFT JOIN explore_trips t
       ON t.day_of_week = s.day_of_week AND t.member_casual IS NOT DISTINCT FROM r.member_casual
GROUP BY s.day_of_week, r.member_casual
