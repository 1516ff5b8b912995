SELECT trip_month, service_type, payment_method_name AS payment_type_desc, count(*) AS trip_count,
    sum(trip_distance) AS total_miles, sum(exact_total)::DOUBLE AS total_revenue, avg(exact_total) AS avg_fare
FROM trip_details
LEFT JOIN payment_terms USING (payment_type)
WHERE in_window AND total_amount > 0
GROUP BY ALL
