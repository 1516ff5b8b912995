SELECT period_start AS week_start_date, driver_key, active_days, shift_count, vehicles_driven, trip_count, online_hours,
    on_trip_hours, gross_revenue, total_cost, total_margin, occupancy_rate, revenue_per_online_hour
FROM driver_periods
WHERE grain = 'week'
