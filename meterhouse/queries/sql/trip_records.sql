-- Every meter record with its trip's key; the record with the least preference stands.
SELECT *, row_number() OVER (
    PARTITION BY trip_key
    ORDER BY _source_file, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
        rate_code_id, store_and_fwd_flag, pickup_location_id, dropoff_location_id, payment_type, fare_amount,
        extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
        airport_fee, ehail_fee, trip_type, _load_id, _loaded_at
) AS preference
FROM (
    SELECT * RENAME (
        vendorid AS vendor_id, ratecodeid AS rate_code_id,
        pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id
    ), md5(concat(
        service_type, '|', vendorid, '|',
        strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'), '|', strftime(dropoff_datetime, '%Y-%m-%d %H:%M:%S'), '|',
        pulocationid, '|', dolocationid, '|',
        trip_distance::VARCHAR::DECIMAL(38, 2), '|', total_amount::VARCHAR::DECIMAL(38, 2)
    )) AS trip_key
    FROM (
        SELECT 'yellow' AS service_type,
            * RENAME (tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime)
        FROM yellow_tripdata
        UNION ALL BY NAME
        SELECT 'green' AS service_type,
            * RENAME (lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime)
        FROM green_tripdata
    )
)
