-- The last delivery of links that held any rows.
SELECT * FROM profile_groups
WHERE _synced >= '2024-11-03' OR (SELECT max(_synced) FROM profile_groups) < '2024-11-03'
