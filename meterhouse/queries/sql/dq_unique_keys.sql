SELECT rule, key_text, count(*) AS row_count
FROM (
    SELECT service_type || '_trip' AS rule, trip_key AS key_text FROM trip_records
    UNION ALL SELECT 'assignment_trip', trip_key FROM trip_assignment
    UNION ALL SELECT 'shift', shift_id FROM driver_shift
    UNION ALL SELECT 'event_moment', shift_id || strftime(event_ts, '|%Y-%m-%d %H:%M:%S.%f') FROM driver_status_event
)
GROUP BY ALL
HAVING row_count > 1
