SELECT * EXCLUDE (lease_rate, revenue_share_pct),
    CASE WHEN lease_type = 'owner_operator' THEN gross_revenue * revenue_share_pct
        WHEN lease_type IN ('lease_daily', 'lease_weekly') THEN lease_rate / if(lease_type = 'lease_weekly', 6, 1)
    END AS shift_cost,
    gross_revenue - shift_cost AS shift_margin
FROM (
    SELECT shift_id, s.driver_id AS driver_key, s.vehicle_id AS vehicle_key, home_garage_id AS garage_key,
        lease_type, lease_rate, revenue_share_pct,
        count(t.trip_key) AS trip_count,
        sum(ifnull(exact_total, 0))::DOUBLE AS gross_revenue,
        sum(ifnull(fare_amount, 0)) AS fare_revenue,
        sum(ifnull(tip_amount, 0)) AS tip_revenue,
        sum(ifnull(airport_fee, 0)) AS airport_fee_collected,
        sum(ifnull(round(exact_surcharges, 2), 0))::DOUBLE AS surcharge_collected,
        ifnull(sum(total_amount) FILTER (payment_type BETWEEN 0 AND 2), 0) AS recognised_revenue,
        sum(ifnull(trip_distance, 0)::DECIMAL(28, 6))::DOUBLE AS paid_miles,
        sum(ifnull(trip_seconds, 0))::BIGINT AS paid_seconds
    FROM driver_shift AS s
    LEFT JOIN fleet_driver USING (driver_id)
    LEFT JOIN standing_assignments AS a USING (shift_id)
    LEFT JOIN trip_details AS t ON t.trip_key = a.trip_key
    GROUP BY ALL
)
