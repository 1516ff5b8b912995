SELECT borough_name, (isodow(pickup_date) % 7)::INTEGER AS day_of_week, daypart_code, count(*) AS trip_count,
    round(sum(exact_total), 2)::DOUBLE AS total_revenue, avg(exact_total) AS avg_fare
FROM zoned_trips
WHERE in_window
GROUP BY ALL
