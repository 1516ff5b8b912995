SELECT trip_key, 1 + ('0x' || left(md5(trip_key), 8))::BIGINT % 420 AS vehicle_bucket, pickup_datetime,
    dropoff_datetime,
    pickup_location_id, dropoff_location_id, trip_distance, total_amount
FROM trip_details
WHERE service_type = 'yellow' AND in_window
    AND date_diff('microsecond', pickup_datetime, dropoff_datetime) BETWEEN 1 AND 21599999999
    AND ('0x' || left(md5(trip_key || 'fleet'), 8))::BIGINT % 100 < 6
