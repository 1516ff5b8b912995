SELECT *,
    on_trip_hours / nullif(round(online_hours * 3600) / 3600, 0) AS occupancy_rate,
    gross_revenue / nullif(round(online_hours * 3600) / 3600, 0) AS revenue_per_online_hour
FROM (
    SELECT shift_date AS activity_date, garage_key, count(vehicle_key) AS active_vehicles,
        ifnull(in_shop, 0) AS vehicles_down, sum(ifnull(shift_count, 0))::BIGINT AS shift_count,
        sum(ifnull(trip_count, 0))::BIGINT AS trip_count, sum(ifnull(online_hours, 0)) AS online_hours,
        sum(ifnull(on_trip_hours, 0)) AS on_trip_hours, sum(ifnull(gross_revenue, 0)) AS gross_revenue
    FROM agg_vehicle_daily
    FULL JOIN (
        SELECT day AS shift_date, garage_id AS garage_key, count(DISTINCT vehicle_id) AS in_shop
        FROM repair_days JOIN fleet_vehicle USING (vehicle_id) GROUP BY ALL
    ) USING (shift_date, garage_key)
    GROUP BY ALL
)
WHERE garage_key IS NOT NULL
