SELECT garage_id AS garage_key, max(garage_name) AS garage_name, max(bay_capacity) AS bay_capacity,
    count(*) AS garage_vehicle_count
FROM fleet_vehicle
WHERE garage_id IS NOT NULL
GROUP BY garage_id
