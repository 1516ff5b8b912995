SELECT trip_key, service_type_key, pickup_date, pickup_zone_key, passenger_count, fare_amount, tip_amount, airport_fee,
    total_amount, source_file, first_batch, kept_batch
FROM fct_trip
JOIN (
    SELECT trip_key, min(_source_file) AS source_file, min(batch) AS first_batch,
        arg_min(batch, preference) AS kept_batch
    FROM (
        SELECT *, 1 + (_loaded_at >= '2024-03-15')::INTEGER + (_loaded_at >= '2024-05-15')::INTEGER AS batch
        FROM trip_records
    )
    GROUP BY trip_key
) USING (trip_key)
