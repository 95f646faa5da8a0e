-- The first 50,000 trips and inspections, with the number of rows beyond them.
SELECT entity, id, date_time, _synced, greatest(count(*) OVER (PARTITION BY entity) - 50000, 0) AS rows_lost
FROM fleet_events
WHERE entity IN ('Trip', 'DVIRLog')
QUALIFY row_number() OVER (PARTITION BY entity ORDER BY date_time NULLS LAST, id, _synced) <= 50000
