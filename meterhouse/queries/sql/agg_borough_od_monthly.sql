SELECT trip_month, t.borough_name AS origin_borough, z.borough_name AS dest_borough,
    count(*) AS trip_count, sum(exact_total)::DOUBLE AS total_revenue, avg(exact_total) AS avg_fare,
    avg(trip_distance) AS avg_distance, avg(trip_seconds / 60) AS avg_minutes
FROM zoned_trips AS t
JOIN zone_days AS z ON z.location_id = dropoff_location_id AND z.day = pickup_date
WHERE in_window AND total_amount > 0
GROUP BY ALL
