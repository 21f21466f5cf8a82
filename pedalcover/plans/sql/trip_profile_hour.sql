-- Each rider type's trips over the hours.
SELECT s.hour_of_day, r.member_casual, count(t.hour_of_day) AS trip_count,
       count(t.hour_of_day) / sum(count(t.hour_of_day)) OVER (PARTITION BY r.member_casual) AS share
FROM (SELECT DISTINCT hour_of_day FROM explore_trips) s
JOIN (SELECT DISTINCT member_casual FROM explore_trips) r ON true
LEFT JOIN explore_trips t
       ON t.hour_of_day = s.hour_of_day AND t.member_casual IS NOT DISTINCT FROM r.member_casual
GROUP BY s.hour_of_day, r.member_casual
