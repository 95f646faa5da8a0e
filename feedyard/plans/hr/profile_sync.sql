-- The newest version of each profile that is neither deleted nor denied.
SELECT * FROM (
    SELECT * FROM profile_log
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _synced DESC, _index DESC) = 1
) WHERE id <> 'test-account' AND NOT _deleted
