SELECT trip_key, shift_id, dropoff_datetime + INTERVAL 1 MINUTE AS break_start_ts,
    lead(pickup_datetime) OVER (PARTITION BY shift_id ORDER BY pickup_datetime, dropoff_datetime, trip_key)
        AS next_pickup_ts,
    date_diff('second', date_trunc('second', dropoff_datetime), date_trunc('second', next_pickup_ts)) AS gap_seconds,
    dropoff_location_id AS zone_id
FROM assigned_trips
QUALIFY next_pickup_ts > dropoff_datetime + INTERVAL 25 MINUTE
