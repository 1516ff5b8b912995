SELECT trip_key, vehicle_id, pickup_datetime,
    row_number() OVER (ORDER BY vehicle_id, pickup_datetime, trip_key) AS sequence_no,
    printf('TA-%09d', sequence_no) AS sequence_label
FROM assigned_trips
