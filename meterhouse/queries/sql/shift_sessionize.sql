SELECT *, count(*) FILTER (is_shift_start) OVER (
    PARTITION BY vehicle_id ORDER BY pickup_datetime, dropoff_datetime, trip_key
) AS shift_seq
FROM (
    SELECT *,
        date_diff('second', date_trunc('second', lag(dropoff_datetime) OVER (
            PARTITION BY vehicle_id ORDER BY pickup_datetime, dropoff_datetime, trip_key
        )), date_trunc('second', pickup_datetime)) AS gap_seconds,
        (gap_seconds <= 18000) IS NOT TRUE AS is_shift_start
    FROM overlap_removal
)
