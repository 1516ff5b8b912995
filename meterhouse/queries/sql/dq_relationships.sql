WITH pointers AS (
    SELECT 'yellow_tripdata' AS child_table, unnest(['pulocationid', 'dolocationid', 'vendorid']) AS child_column,
        unnest([pulocationid, dolocationid, vendorid])::VARCHAR AS orphan_value
    FROM yellow_tripdata
    UNION ALL
    SELECT 'green_tripdata', unnest(['pulocationid', 'dolocationid', 'vendorid']),
        unnest([pulocationid, dolocationid, vendorid])::VARCHAR
    FROM green_tripdata
    UNION ALL SELECT 'trip_assignment', unnest(['trip_key', 'shift_id']), unnest([trip_key, shift_id])
    FROM trip_assignment
    UNION ALL SELECT 'driver_status_event', 'shift_id', shift_id FROM driver_status_event
    UNION ALL
    SELECT 'driver_shift', unnest(['driver_id', 'vehicle_id']), unnest([driver_id, vehicle_id])::VARCHAR
    FROM driver_shift
    UNION ALL SELECT 'maintenance_event', 'vehicle_id', vehicle_id::VARCHAR FROM maintenance_event
), targets AS (
    SELECT unnest(['pulocationid', 'dolocationid']) AS child_column, location_id::VARCHAR AS orphan_value
    FROM zone_master
    UNION ALL SELECT 'vendorid', vendor_id::VARCHAR FROM vendor_master
    UNION ALL SELECT 'trip_key', trip_key FROM silver_trips
    UNION ALL SELECT 'shift_id', shift_id FROM driver_shift
    UNION ALL SELECT 'driver_id', driver_id::VARCHAR FROM fleet_driver
    UNION ALL SELECT 'vehicle_id', vehicle_id::VARCHAR FROM fleet_vehicle
)
SELECT *, count(*) AS row_count
FROM pointers
ANTI JOIN targets USING (child_column, orphan_value)
WHERE orphan_value IS NOT NULL
GROUP BY ALL
