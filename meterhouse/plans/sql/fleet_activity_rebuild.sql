SELECT printf('SH-%08d', row_number() OVER (ORDER BY vehicle_id, shift_seq)) AS shift_id, vehicle_id, shift_seq,
    min(pickup_datetime) - INTERVAL 7 MINUTE AS shift_start_ts,
    max(dropoff_datetime) + INTERVAL 4 MINUTE AS shift_end_ts,
    count(*) AS trip_count, sum(trip_distance) AS shift_miles,
    count(*) FILTER (next_pickup > dropoff_datetime + INTERVAL 25 MINUTE) AS break_count,
    3 + 3 * trip_count + break_count AS event_count
FROM (
    SELECT *, lead(pickup_datetime) OVER (
        PARTITION BY vehicle_id, shift_seq ORDER BY pickup_datetime, dropoff_datetime, trip_key
    ) AS next_pickup
    FROM shift_sessionize
    JOIN (SELECT trip_key, trip_distance FROM trip_details) USING (trip_key)
)
GROUP BY vehicle_id, shift_seq
