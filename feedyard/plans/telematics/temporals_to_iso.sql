-- The event feed with its timestamps as ISO text.
SELECT id, entity,
    replace(strftime(date_time, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS date_time,
    CASE WHEN detail IS NOT NULL THEN {
        'ended_at': replace(strftime(detail.ended_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', ''),
        'distance_km': detail.distance_km,
        'category': detail.category,
        'due_date': detail.due_date,
        'defects': list_transform(detail.defects, lambda d: CASE WHEN d IS NOT NULL THEN {
            'component': d.component,
            'remark': d.remark,
            'repaired_at': replace(strftime(d.repaired_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
        } END)
    } END AS detail,
    replace(strftime(_synced, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS _synced
FROM fleet_events
