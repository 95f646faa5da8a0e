-- Each feed's highest batch and its rows without a batch.
SELECT feed, _batch, _index, _synced, record_id
FROM timeoff_staging
QUALIFY _batch IS NULL OR _batch = max(_batch) OVER (PARTITION BY feed)
