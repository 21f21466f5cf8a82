-- Bicycle crashes and clean trips on every day of the year.
SELECT *, bike_crashes / nullif(avg(bike_crashes) OVER (), 0) AS daily_multiplier,
       1000 * bike_crashes / nullif(trip_count, 0) AS crashes_per_1000_trips
FROM (
    SELECT calendar_day,
           (SELECT count(*) FROM model_crashes WHERE is_bike_crash AND crash_day = calendar_day)
               AS bike_crashes,
           (SELECT count(*) FROM explore_trips WHERE CAST(started_at AS DATE) = calendar_day)
               AS trip_count
    FROM (SELECT DATE '2025-01-01' + CAST(range AS INT) AS calendar_day FROM range(365))
)
