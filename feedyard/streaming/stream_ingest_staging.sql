-- Every landed row, exactly once.
SELECT * FROM timeoff_staging
