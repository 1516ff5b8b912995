WITH cells AS (
    SELECT 'yellow_tripdata' AS table_name,
        unnest(['vendorid', 'total_amount', 'payment_type', 'ratecodeid']) AS column_name,
        unnest([vendorid::VARCHAR, total_amount::VARCHAR, payment_type::VARCHAR, ratecodeid::VARCHAR]) AS cell
    FROM yellow_tripdata
    UNION ALL
    SELECT 'green_tripdata', unnest(['vendorid', 'total_amount', 'payment_type', 'ratecodeid']),
        unnest([vendorid::VARCHAR, total_amount::VARCHAR, payment_type::VARCHAR, ratecodeid::VARCHAR])
    FROM green_tripdata
    UNION ALL SELECT 'driver_shift', 'shift_end_ts', shift_end_ts::VARCHAR FROM driver_shift
    UNION ALL SELECT 'driver_status_event', 'status_code', status_code FROM driver_status_event
    UNION ALL SELECT 'fleet_driver', 'lease_type', lease_type FROM fleet_driver
), checks AS (
    SELECT unnest(table_names) AS table_name, column_name, accepted
    FROM (VALUES
        (['yellow_tripdata', 'green_tripdata'], 'vendorid', NULL),
        (['yellow_tripdata', 'green_tripdata'], 'total_amount', NULL),
        (['yellow_tripdata', 'green_tripdata'], 'payment_type', ['0', '1', '2', '3', '4', '5', '6']),
        (['yellow_tripdata', 'green_tripdata'], 'ratecodeid', ['1', '2', '3', '4', '5', '6']),
        (['driver_shift'], 'shift_end_ts', NULL),
        (['driver_status_event'], 'status_code', NULL),
        (['driver_status_event'], 'status_code', ['LOGIN', 'AVAILABLE', 'DISPATCHED', 'ON_TRIP', 'BREAK', 'LOGOUT']),
        (['fleet_driver'], 'lease_type', ['lease_daily', 'lease_weekly', 'owner_operator'])
    ) AS listed(table_names, column_name, accepted)
)
SELECT table_name, column_name, rule, count(found) AS checked_rows, count(found) FILTER (fails) AS failing_rows,
    count(DISTINCT cell) FILTER (fails) AS failing_values, count(found) FILTER (fails) = 0 AS passed
FROM (
    SELECT checks.table_name, checks.column_name, if(accepted IS NULL, 'not_null', 'accepted_values') AS rule, cell,
        cells.table_name AS found, if(accepted IS NULL, cell IS NULL, NOT list_contains(accepted, cell)) AS fails
    FROM checks
    LEFT JOIN cells USING (table_name, column_name)
)
GROUP BY ALL
