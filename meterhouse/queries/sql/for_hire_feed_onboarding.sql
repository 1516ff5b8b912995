SELECT pickup_date, pickup_location_id, zone_label AS zone_name, borough_name,
    count(*) FILTER (service = 'yellow') AS yellow_trips, count(*) FILTER (service = 'green') AS green_trips,
    count(*) FILTER (service = 'for_hire') AS for_hire_trips, avg((service = 'for_hire')::INTEGER) AS for_hire_share
FROM (
    SELECT service_type AS service, pickup_date, pickup_location_id FROM trip_details
    UNION ALL
    SELECT 'for_hire', min(pickup_datetime)::DATE, pulocationid
    FROM for_hire_tripdata
    GROUP BY upper(trim(ifnull(hvfhs_license_num, ''))), date_trunc('second', pickup_datetime),
        date_trunc('second', dropoff_datetime), pulocationid, dolocationid, trip_miles::VARCHAR::DECIMAL(38, 2),
        CASE WHEN base_passenger_fare != 0 THEN base_passenger_fare < 0 ELSE ifnull(tips, 0) < 0 END
)
LEFT JOIN LATERAL (
    SELECT * FROM zone_master
    WHERE location_id = pickup_location_id AND valid_from_date <= pickup_date AND pickup_date < valid_to_date
    ORDER BY valid_from_date DESC LIMIT 1
) ON true
WHERE pickup_date BETWEEN '2024-01-01' AND '2024-06-30'
GROUP BY ALL
