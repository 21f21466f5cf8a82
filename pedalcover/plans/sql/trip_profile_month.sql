-- Each rider type's trips over the months.
SELECT s.month, r.member_casual, count(t.month) AS trip_count,
       count(t.month) / sum(count(t.month)) OVER (PARTITION BY r.member_casual) AS share
FROM (SELECT DISTINCT month FROM explore_trips) s
JOIN (SELECT DISTINCT member_casual FROM explore_trips) r ON true
LEFT JOIN explore_trips t
       ON t.month = s.month AND t.member_casual IS NOT DISTINCT FROM r.member_casual
GROUP BY s.month, r.member_casual
