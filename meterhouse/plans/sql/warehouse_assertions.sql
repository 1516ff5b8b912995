SELECT *, if(assertion = 'negative_intervals', 5000, 0)::BIGINT AS allowed, violations <= allowed AS passed
FROM (
    SELECT 'trip_rowcount' AS assertion, abs(count(*) - (SELECT count(*) FROM silver_trips)) AS violations FROM fct_trip
    UNION ALL SELECT 'airport_fee_only_on_yellow', count(airport_fee) FROM int_trips_enriched
    WHERE service_type = 'green'
    UNION ALL SELECT 'negative_intervals', count(*) FROM fct_status_interval WHERE is_negative_interval
    UNION ALL SELECT 'zone_version_overlap', count(*) FROM dq_scd2_overlap WHERE dimension = 'zone'
        AND problem = 'overlap'
    UNION ALL SELECT 'shift_time_budget', count(*) FROM dq_time_budget
    UNION ALL
    SELECT 'zone_monthly_hours', count(*)
    FROM agg_zone_monthly AS m
    FULL JOIN (
        SELECT date_trunc('month', interval_date)::DATE AS month_start_date, location_id AS zone_natural_key,
            coalesce(sum(COLUMNS('_hours$')), 0)
        FROM agg_zone_occupancy_hourly WHERE interval_date BETWEEN '2024-01-01' AND '2024-06-30' GROUP BY ALL
    ) AS h USING (month_start_date, zone_natural_key)
    WHERE (greatest(abs(m.total_hours - h.total_hours), abs(m.on_trip_hours - h.on_trip_hours),
        abs(m.available_hours - h.available_hours), abs(m.break_hours - h.break_hours)) <= 0.001) IS NOT TRUE
    UNION ALL
    SELECT 'zone_monthly_rate', count(*) FROM agg_zone_monthly
    WHERE total_hours > 0 AND abs(zone_utilization_rate * total_hours - on_trip_hours) > 0.0001 * total_hours
)
