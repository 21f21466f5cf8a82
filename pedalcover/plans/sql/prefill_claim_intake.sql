-- Each claim with its ride's times and the last GPS fix before the incident.
WITH logged AS (
    SELECT ride_id, started_at, ended_at, start_station_id
    FROM parsed_trips
    QUALIFY row_number() OVER (
        PARTITION BY ride_id ORDER BY ended_at DESC NULLS LAST, started_at DESC NULLS LAST, start_station_id NULLS LAST
    ) = 1
)
SELECT claim_id, p.ride_id, started_at, ended_at, start_station_id,
       CASE WHEN started_at IS NOT NULL AND ended_at IS NOT NULL
            THEN incident_at BETWEEN started_at AND ended_at END AS during_ride,
       recorded_at AS fix_at, latitude AS fix_lat, longitude AS fix_lng
FROM ride_claims
LEFT JOIN (SELECT DISTINCT * FROM ride_policies) p USING (policy_id)
LEFT JOIN logged t ON t.ride_id = p.ride_id
LEFT JOIN (
    SELECT * FROM ride_tracks WHERE isfinite(latitude + longitude) AND latitude <> 0 AND longitude <> 0
) f ON f.ride_id = p.ride_id AND recorded_at <= incident_at
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY recorded_at DESC, latitude, longitude) = 1
