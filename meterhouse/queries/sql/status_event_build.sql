SELECT shift_id, row_number() OVER (PARTITION BY shift_id ORDER BY event_ts, kind, trip_key) AS event_seq, event_ts,
    ['LOGIN', 'AVAILABLE', 'DISPATCHED', 'ON_TRIP', 'AVAILABLE', 'BREAK', 'LOGOUT'][kind] AS status_code, zone_id,
    trip_key
FROM (
    SELECT shift_id, unnest([1, 2, 7]) AS kind,
        unnest([shift_start_ts, shift_start_ts + INTERVAL 1 MINUTE, shift_end_ts]) AS event_ts
    FROM driver_shift
    UNION ALL BY NAME
    SELECT shift_id, trip_key, unnest([3, 4, 5]) AS kind,
        unnest([pickup_datetime - INTERVAL 3 MINUTE, pickup_datetime, dropoff_datetime]) AS event_ts,
        unnest([pickup_location_id, pickup_location_id, dropoff_location_id]) AS zone_id
    FROM assigned_trips
    UNION ALL BY NAME
    SELECT shift_id, trip_key, 6 AS kind, break_start_ts AS event_ts, zone_id FROM break_detection
)
WHERE event_ts IS NOT NULL AND shift_id IN (SELECT shift_id FROM driver_shift)
