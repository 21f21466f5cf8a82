-- The priced trips with the number of crashes near either end.
SELECT t.*, coalesce(hits.crashes_near, 0) AS crashes_near,
       CAST(hits.crashes_near IS NOT NULL AS INT) AS accident_proximal
FROM priced_trips t
LEFT JOIN (SELECT journey, count(DISTINCT collision_id) AS crashes_near
           FROM endpoint_matches GROUP BY journey) hits
       ON journey IS NOT DISTINCT FROM (started_at, start_lat, start_lng, ended_at, end_lat, end_lng)
