-- The reported crashes of the model year inside the city.
SELECT * FROM flagged_crashes WHERE NOT amended AND in_box AND year(crash_dt) = 2025
