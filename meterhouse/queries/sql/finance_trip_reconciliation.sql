SELECT date_trunc('month', pickup_datetime)::DATE AS trip_month, service_type,
    CASE
        WHEN preference > 1 THEN 'repeat'
        WHEN pickup_datetime < '2024-01-01' OR pickup_datetime >= '2024-07-01' THEN 'outside_window'
        WHEN total_amount IS NULL THEN 'missing_total'
        WHEN total_amount < 0 THEN 'refund'
        WHEN total_amount = 0 THEN 'zero_total'
        WHEN zone_key IS NULL THEN 'no_zone'
        ELSE 'reported'
    END AS disposition,
    count(*) AS row_count, round(sum(total_amount::DECIMAL(28, 6)), 2)::DOUBLE AS total_amount
FROM trip_records
LEFT JOIN zone_days ON location_id = pickup_location_id AND day = pickup_datetime::DATE
GROUP BY 1, 2, 3
