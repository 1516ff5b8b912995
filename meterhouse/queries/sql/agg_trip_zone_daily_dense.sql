SELECT * REPLACE (total_revenue::DOUBLE AS total_revenue),
    lag(trip_count) OVER history AS prev_day_trip_count,
    lag(trip_count, 7) OVER history AS same_day_last_week_trip_count,
    avg(trip_count) OVER (history ROWS 6 PRECEDING) AS trip_count_7d_avg,
    (sum(total_revenue) OVER (history ROWS 27 PRECEDING))::DOUBLE AS revenue_28d_rolling
FROM (
    SELECT pickup_date, pickup_location_id, count(trip_key) AS trip_count,
        round(ifnull(sum(exact_total), 0), 2) AS total_revenue
    FROM (
        SELECT pickup_location_id, DATE '2024-01-01' + unnest(range(182))::INTEGER AS pickup_date
        FROM (SELECT DISTINCT pickup_location_id FROM trip_details WHERE in_window)
    )
    LEFT JOIN trip_details USING (pickup_date, pickup_location_id)
    GROUP BY ALL
)
WINDOW history AS (PARTITION BY pickup_location_id ORDER BY pickup_date)
