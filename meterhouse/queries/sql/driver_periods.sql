-- Known drivers' shifts summed directly for each length of period; 'year' stands for all time.
SELECT *,
    on_trip_hours / nullif(online_hours, 0) AS occupancy_rate,
    gross_revenue / nullif(online_hours, 0) AS revenue_per_online_hour,
    gross_revenue / nullif(trip_count, 0) AS revenue_per_trip,
    trip_count / nullif(online_hours, 0) AS trips_per_online_hour
FROM (
    SELECT grain, if(grain = 'year', NULL, date_trunc(grain, shift_date)::DATE) AS period_start, driver_key, garage_key,
        count(DISTINCT shift_date) AS active_days, count(*) AS shift_count,
        count(*) FILTER (is_unclosed_shift) AS unclosed_shift_count, count(DISTINCT vehicle_key) AS vehicles_driven,
        sum(trip_count)::BIGINT AS trip_count, sum(online_seconds) / 3600 AS online_hours,
        sum(on_trip_seconds) / 3600 AS on_trip_hours, sum(break_seconds) / 3600 AS break_hours,
        sum(gross_revenue::DECIMAL(28, 6))::DOUBLE AS gross_revenue, sum(tip_revenue) AS tip_revenue,
        sum(airport_fee_collected) AS airport_fee_collected, sum(shift_cost) AS total_cost,
        sum(shift_margin) AS total_margin, sum(paid_miles) AS paid_miles
    FROM (SELECT *, unnest(['day', 'week', 'month', 'year']) AS grain FROM fct_shift)
    WHERE driver_key IN (SELECT driver_id FROM fleet_driver)
    GROUP BY ALL
)
