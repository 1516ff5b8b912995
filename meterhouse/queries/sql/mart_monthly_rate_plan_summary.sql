SELECT trip_month, service_type, payment_type, rate_code_id,
    CASE WHEN rate_code_id = 1 THEN 'meter' WHEN rate_code_id IN (2, 6) THEN 'flat'
        WHEN rate_code_id IN (3, 4) THEN 'meter_plus' WHEN rate_code_id = 5 THEN 'negotiated'
        WHEN rate_code_id = 99 THEN 'unknown' END AS pricing_model,
    CASE WHEN rate_code_id IN (2, 3) THEN true WHEN rate_code_id IN (1, 4, 5, 6, 99) THEN false END AS is_airport_plan,
    count(*) AS trip_count, sum(trip_distance) AS total_miles, sum(exact_total)::DOUBLE AS total_revenue,
    avg(exact_total) AS avg_fare
FROM trip_details
WHERE in_window AND total_amount > 0 AND payment_type BETWEEN 0 AND 6
GROUP BY ALL
