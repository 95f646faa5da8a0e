-- Each feed's highest batch.
SELECT * FROM timeoff_staging QUALIFY _batch = max(_batch) OVER (PARTITION BY feed)
