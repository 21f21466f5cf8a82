-- The premium's ROC curve, and its area from comparing all pairs of premiums.
WITH levels AS (
    SELECT CAST(round(100 * premium_usd) AS INT) AS premium_cents, count(*) AS trip_count,
           count(*) FILTER (accident_proximal = 1) AS proximal_count,
           count(*) FILTER (accident_proximal = 0) AS other_count
    FROM labelled_trips
    GROUP BY 1
)
SELECT premium_cents, trip_count, proximal_count,
       sum(proximal_count) OVER w / nullif(sum(proximal_count) OVER (), 0) AS true_positive_rate,
       sum(other_count) OVER w / nullif(sum(other_count) OVER (), 0) AS false_positive_rate,
       (SELECT sum(a.proximal_count * b.other_count * (sign(a.premium_cents - b.premium_cents) + 1) / 2)
               / nullif(sum(a.proximal_count * b.other_count), 0)
        FROM levels a, levels b) AS auc
FROM levels
WINDOW w AS (ORDER BY premium_cents DESC)
