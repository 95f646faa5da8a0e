-- The newest daily extract of the groups.
SELECT * FROM group_log WHERE _batch = (SELECT max(_batch) FROM group_log)
