-- Crashes left after each cleaning step.
SELECT *, lag(rows_kept) OVER (ORDER BY step_no) - rows_kept AS rows_removed
FROM (
    SELECT unnest([0, 1, 2, 3, 4, 5]) AS step_no,
           unnest(['loaded', 'readable', 'in_year', 'geocoded', 'in_box', 'bicycle']) AS step,
           unnest([count(*),
                   count(crash_dt),
                   count(*) FILTER (year(crash_dt) = 2025),
                   count(*) FILTER (year(crash_dt) = 2025 AND NOT isnan(latitude) AND NOT isnan(longitude)),
                   count(*) FILTER (year(crash_dt) = 2025 AND in_box),
                   count(*) FILTER (year(crash_dt) = 2025 AND in_box AND is_bike_crash)]) AS rows_kept
    FROM flagged_crashes
    WHERE NOT amended
)
