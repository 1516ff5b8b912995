SELECT pickup_date AS trip_date, pickup_location_id, old_trip_count, new_trip_count,
    was::DOUBLE AS old_revenue, now::DOUBLE AS new_revenue,
    round(ifnull(now, 0) - ifnull(was, 0), 2)::DOUBLE AS revenue_change,
    CASE WHEN old_trip_count IS NULL THEN 'added' WHEN old_trip_count = new_trip_count
        AND revenue_change = 0 THEN 'unchanged'
        ELSE 'restated' END AS change
FROM (
    SELECT day AS pickup_date, pickup_location_id, count(*) AS old_trip_count, sum(total_amount::DECIMAL(28, 6)) AS was
    FROM (
        SELECT * FROM trip_records WHERE _loaded_at < '2024-06-15'
        QUALIFY preference = min(preference) OVER (PARTITION BY trip_key)
    )
    JOIN zone_days ON location_id = pickup_location_id AND day = pickup_datetime::DATE
    WHERE total_amount > 0 AND day BETWEEN '2024-01-01' AND '2024-06-30'
    GROUP BY ALL
)
FULL JOIN (
    SELECT pickup_date, pickup_location_id, count(*) AS new_trip_count, sum(exact_total) AS now
    FROM zoned_trips
    WHERE total_amount > 0 AND pickup_date BETWEEN '2023-01-01' AND '2024-06-30'
    GROUP BY ALL
) USING (pickup_date, pickup_location_id)
