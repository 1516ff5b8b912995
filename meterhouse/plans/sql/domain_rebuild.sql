SELECT 'bronze' AS layer, 'yellow_tripdata' AS table_name, count(*) AS row_count,
    round(sum(total_amount::DECIMAL(28, 6)), 2)::DOUBLE AS control_total
FROM yellow_tripdata
UNION ALL SELECT 'bronze', 'green_tripdata', count(*), round(sum(total_amount::DECIMAL(28, 6)), 2) FROM green_tripdata
UNION ALL SELECT 'bronze', 'taxi_zone_lookup', count(*), NULL FROM current_zones
UNION ALL SELECT 'bronze', 'payment_type_ref', 7, NULL
UNION ALL SELECT 'bronze', 'rate_code_ref', 6, NULL
UNION ALL SELECT 'bronze', 'vendor_ref', count(DISTINCT vendor_id), NULL FROM vendor_master
UNION ALL SELECT 'silver', 'trips', count(*), round(sum(exact_total), 2) FROM trip_details
UNION ALL SELECT 'silver', 'zones', count(*), NULL FROM current_zones
UNION ALL SELECT 'silver', 'payment_types', 7, NULL
UNION ALL SELECT 'silver', 'rate_codes', 6, NULL
UNION ALL SELECT 'gold', 'dim_zone', count(*), NULL FROM current_zones
UNION ALL
SELECT 'gold', 'mart_daily_zone_revenue', count(*), round(sum(total_revenue::DECIMAL(28, 6)), 2)
FROM gold_daily_zone_revenue
UNION ALL
SELECT 'gold', 'mart_monthly_service_summary', count(*), round(sum(total_revenue::DECIMAL(28, 6)), 2)
FROM gold_monthly_service_summary
