WITH runs AS (
    SELECT TIMESTAMP '2024-07-02 03:00:00' + to_days(unnest([0, 1, 2])) AS run_at
), loads AS (
    SELECT 'yellow_tripdata' AS loaded_table, _loaded_at FROM yellow_tripdata
    UNION ALL SELECT 'green_tripdata', _loaded_at FROM green_tripdata
    UNION ALL SELECT 'zone_master', _loaded_at FROM zone_master
), whole_tables (table_name, column_name, rule, checked_rows, failing_rows) AS (
    SELECT 'trip_assignment', unnest(['assignment_id', 'assignment_id', 'trip_key', 'shift_id']),
        unnest(['unique', 'not_null', 'not_null', 'relationships']), count(*),
        unnest([
            count(*) FILTER (copies > 1), count(*) - count(assignment_id), count(*) - count(trip_key),
            count(*) FILTER (is_orphan)
        ])
    FROM (
        SELECT *, count(assignment_id) OVER (PARTITION BY assignment_id) AS copies,
            shift_id NOT IN (SELECT shift_id FROM driver_shift) AS is_orphan
        FROM trip_assignment
    )
    UNION ALL
    SELECT 'driver_shift', 'shift_id', unnest(['unique', 'not_null']), count(*),
        unnest([count(*) FILTER (copies > 1), count(*) - count(shift_id)])
    FROM (SELECT *, count(shift_id) OVER (PARTITION BY shift_id) AS copies FROM driver_shift)
    UNION ALL
    SELECT 'driver_status_event', unnest(['event_id', 'event_id', 'status_code']),
        unnest(['unique', 'not_null', 'accepted_values']), count(*),
        unnest([
            count(*) FILTER (copies > 1), count(*) - count(event_id),
            count(*) FILTER (status_code NOT IN ('LOGIN', 'AVAILABLE', 'DISPATCHED', 'ON_TRIP', 'BREAK', 'LOGOUT'))
        ])
    FROM (SELECT *, count(event_id) OVER (PARTITION BY event_id) AS copies FROM driver_status_event)
), counted AS (
    SELECT * FROM runs, whole_tables
    UNION ALL
    SELECT run_at, 'zone_master', 'borough_name', 'accepted_values', count(_loaded_at),
        count(*) FILTER (borough_name NOT IN (
            'Corvane', 'Eldermoor', 'Quillhaven', 'Brask Heights', 'Tessim Island', 'Ouvré Field', 'Unknown', 'N/A'
        ))
    FROM runs LEFT JOIN zone_master ON _loaded_at <= run_at
    GROUP BY run_at
)
SELECT *, NULL::BIGINT AS age_seconds, if(failing_rows > 0, 'error', 'pass') AS status FROM counted
UNION ALL
SELECT run_at, name, '_loaded_at', 'freshness', count(_loaded_at), NULL,
    date_diff('second', date_trunc('second', max(_loaded_at)), run_at) AS age,
    CASE WHEN age <= 36 * 3600 THEN 'pass' WHEN age <= 72 * 3600 THEN 'warn' ELSE 'error' END
FROM (SELECT run_at, unnest(['yellow_tripdata', 'green_tripdata', 'zone_master']) AS name FROM runs)
LEFT JOIN loads ON loaded_table = name AND _loaded_at <= run_at
GROUP BY run_at, name
