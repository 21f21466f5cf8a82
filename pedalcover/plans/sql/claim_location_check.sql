-- Each claim's distance to the nearest fix of its ride.
WITH reports AS (
    SELECT c.*, p.ride_id,
           coalesce(isfinite(incident_lat + incident_lng) AND incident_lat <> 0 AND incident_lng <> 0, false)
               AS located
    FROM ride_claims c LEFT JOIN (SELECT DISTINCT * FROM ride_policies) p USING (policy_id)
), fixes AS (
    SELECT * FROM ride_tracks WHERE isfinite(latitude + longitude) AND latitude <> 0 AND longitude <> 0
)
SELECT claim_id, r.ride_id,
       min(CASE WHEN f.ride_id IS NOT NULL THEN 2 * 6371000 * asin(sqrt(least(1, greatest(0,
           pow(sin(radians(latitude - incident_lat) / 2), 2)
           + cos(radians(incident_lat)) * cos(radians(latitude))
             * pow(sin(radians(longitude - incident_lng) / 2), 2))))) END) AS nearest_fix_m,
       CASE WHEN NOT located THEN 'no_location'
            WHEN nearest_fix_m IS NULL THEN 'no_track'
            WHEN nearest_fix_m <= 250 THEN 'plausible'
            ELSE 'implausible' END AS verdict
FROM reports r LEFT JOIN fixes f ON located AND f.ride_id = r.ride_id
GROUP BY claim_id, r.ride_id, located
