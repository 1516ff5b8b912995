-- One row per trip with what most statements derive from it. Exact amounts are decimals.
SELECT *,
    pickup_datetime::DATE AS pickup_date,
    date_trunc('month', pickup_datetime)::DATE AS trip_month,
    hour(pickup_datetime)::INTEGER AS pickup_hour,
    (SELECT daypart_code FROM daypart_hours WHERE hour_of_day = hour(pickup_datetime)) AS daypart_code,
    pickup_date >= DATE '2024-01-01' AND pickup_date < DATE '2024-07-01' AS in_window,
    date_diff('second', date_trunc('second', pickup_datetime), date_trunc('second', dropoff_datetime)) AS trip_seconds,
    trip_distance * 3600 / nullif(trip_seconds, 0) AS avg_mph,
    total_amount::DECIMAL(28, 6) AS exact_total,
    (ifnull(extra, 0) + ifnull(mta_tax, 0) + ifnull(improvement_surcharge, 0)
        + ifnull(congestion_surcharge, 0))::DECIMAL(28, 6) AS exact_surcharges,
    CASE WHEN payment_type IN (0, 1) THEN tip_amount / nullif(fare_amount, 0) END AS measurable_tip_rate,
    CASE WHEN service_type = 'green' THEN 'not_applicable' WHEN airport_fee IS NULL THEN 'missing' ELSE 'present'
    END AS airport_fee_status
FROM trip_records
WHERE preference = 1
