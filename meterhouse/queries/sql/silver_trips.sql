SELECT trip_key, service_type, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
    rate_code_id, store_and_fwd_flag, pickup_location_id, dropoff_location_id, payment_type, fare_amount, extra,
    mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge, total_amount, _load_id, _source_file
FROM trip_records
WHERE preference = 1
