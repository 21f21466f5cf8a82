-- The chain ladder on the full triangle of months of sale and months of delay.
WITH sales AS (
    SELECT DISTINCT policy_id, CAST(date_trunc('month', bought_at) AS DATE) AS sale_month FROM ride_policies
), aged AS (
    SELECT sale_month, premium_cents, CAST(date_diff('month', sale_month, max(sale_month) OVER ()) AS INT) AS age_months
    FROM pilot_loss_ratio
), amounts AS (
    SELECT sale_month, age_months, greatest(date_diff('month', sale_month, date_trunc('month', reported_at)), 0) AS lag,
           CASE WHEN claim_status = 'paid' THEN coalesce(payout_cents, 0) ELSE 0 END AS cents
    FROM ride_claims JOIN sales USING (policy_id) JOIN aged USING (sale_month)
), steps AS (
    SELECT k, sum(cents) FILTER (lag <= k + 1) / nullif(sum(cents) FILTER (lag <= k), 0) AS factor
    FROM (SELECT *, unnest(range(age_months)) AS k FROM amounts)
    GROUP BY k
), developed AS (
    SELECT *, (SELECT coalesce(product(factor), 1) FROM steps WHERE k >= age_months) AS development_factor
    FROM (
        SELECT sale_month, age_months, premium_cents,
               CAST(coalesce(sum(cents) FILTER (lag <= age_months), 0) AS BIGINT) AS reported_cents,
               CAST(coalesce(sum(cents) FILTER (lag > age_months), 0) AS BIGINT) AS later_cents
        FROM aged LEFT JOIN amounts USING (sale_month, age_months)
        GROUP BY ALL
    )
)
SELECT sale_month, age_months, premium_cents, reported_cents, development_factor,
       reported_cents * (development_factor - 1) AS reserve_cents,
       (reported_cents + reserve_cents) / nullif(premium_cents, 0) AS ultimate_loss_ratio, later_cents
FROM developed
