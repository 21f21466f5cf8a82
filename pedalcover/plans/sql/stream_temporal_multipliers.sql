-- Once every report has arrived, the multipliers are those of the batch job.
SELECT * FROM temporal_multipliers
