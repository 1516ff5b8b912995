SELECT pickup_date AS trip_date, pickup_location_id, borough_name AS borough, zone_label AS zone_name,
    count(*) AS trip_count, sum(fare_amount) AS fare_revenue, sum(tip_amount) AS tip_revenue,
    sum(exact_total)::DOUBLE AS total_revenue
FROM trip_details
LEFT JOIN current_zones ON location_id = pickup_location_id
WHERE in_window AND total_amount > 0
GROUP BY ALL
