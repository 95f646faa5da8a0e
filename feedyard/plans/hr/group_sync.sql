-- The newest version of each group, tombstones included.
SELECT * FROM group_log
QUALIFY row_number() OVER (PARTITION BY id ORDER BY _synced DESC, _index DESC) = 1
