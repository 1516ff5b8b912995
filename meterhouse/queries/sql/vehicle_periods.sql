-- Known vehicles' shifts summed directly per day and per month.
SELECT *,
    on_trip_hours / nullif(online_hours, 0) AS occupancy_rate,
    gross_revenue / nullif(online_hours, 0) AS revenue_per_online_hour
FROM (
    SELECT grain, date_trunc(grain, shift_date)::DATE AS period_start, vehicle_key, garage_id AS garage_key,
        count(DISTINCT shift_date) AS active_days, count(*) AS shift_count,
        count(DISTINCT driver_key) AS distinct_drivers,
        sum(trip_count)::BIGINT AS trip_count, sum(online_seconds) / 3600 AS online_hours,
        sum(on_trip_seconds) / 3600 AS on_trip_hours, sum(gross_revenue::DECIMAL(28, 6))::DOUBLE AS gross_revenue,
        sum(paid_miles) AS paid_miles, sum(odometer_miles::DECIMAL(28, 6))::DOUBLE AS odometer_miles
    FROM (SELECT * EXCLUDE (garage_key), unnest(['day', 'month']) AS grain FROM fct_shift)
    JOIN fleet_vehicle ON vehicle_id = vehicle_key
    GROUP BY ALL
)
