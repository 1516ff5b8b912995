SELECT trip_key, vehicle_id, pickup_datetime, dropoff_datetime
FROM assigned_trips
WHERE is_candidate
QUALIFY (lag(dropoff_datetime) OVER (PARTITION BY vehicle_id ORDER BY pickup_datetime, dropoff_datetime, trip_key)
    > pickup_datetime) IS NOT TRUE
