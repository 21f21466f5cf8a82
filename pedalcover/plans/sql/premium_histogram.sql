-- Premiums in 30 equal bins, in whole cents.
WITH paid AS (
    SELECT CAST(round(100 * premium_usd) AS BIGINT) AS cents FROM priced_trips
), extent AS (
    SELECT min(cents) - if(min(cents) = max(cents), 50, 0) AS lo,
           max(cents) + if(min(cents) = max(cents), 50, 0) AS hi
    FROM paid
), binned AS (
    SELECT least(30, 1 + 30 * (cents - lo) // (hi - lo)) AS place FROM paid JOIN extent ON true
)
SELECT CAST(n AS INT) AS bin_no, (lo + (n - 1) * (hi - lo) / 30) / 100 AS bin_low,
       (lo + n * (hi - lo) / 30) / 100 AS bin_high,
       (SELECT count(*) FROM binned WHERE place = n) AS trip_count
FROM range(1, 31) bins(n) LEFT JOIN extent ON true
