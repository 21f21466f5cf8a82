-- Each policy beside its ride's earliest start and highest premium, with the first exception that applies.
WITH logged AS (
    SELECT ride_id, min(started_at) AS started_at FROM parsed_trips GROUP BY ride_id
), premiums AS (
    SELECT ride_id, CAST(round(100 * max(premium_usd)) AS BIGINT) AS model_cents FROM priced_trips GROUP BY ride_id
)
SELECT policy_id, ride_id, CAST(date_trunc('month', bought_at) AS DATE) AS sale_month, started_at,
       charged_cents, model_cents, charged_cents - model_cents AS gap_cents,
       CASE WHEN logged.ride_id IS NULL THEN 'no_ride'
            WHEN row_number() OVER (PARTITION BY ride_id ORDER BY bought_at, policy_id) > 1 THEN 'double_cover'
            WHEN bought_at > started_at THEN 'bought_late'
            WHEN model_cents IS NULL THEN 'unpriced'
            WHEN charged_cents IS NULL THEN 'charge_missing'
            ELSE 'matched' END AS outcome
FROM (SELECT DISTINCT * FROM ride_policies) LEFT JOIN logged USING (ride_id) LEFT JOIN premiums USING (ride_id)
