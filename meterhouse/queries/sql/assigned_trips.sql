SELECT *,
    in_window AND dropoff_datetime > pickup_datetime
        AND dropoff_datetime < pickup_datetime + INTERVAL 6 HOUR AS is_candidate
FROM trip_details
JOIN standing_assignments USING (trip_key)
WHERE service_type = 'yellow'
