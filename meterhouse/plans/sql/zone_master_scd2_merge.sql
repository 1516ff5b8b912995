WITH tiers AS (
    SELECT *, ['very_high', 'high', 'moderate', 'low'][ntile(4) OVER (ORDER BY pickups DESC, location_id)] AS earned
    FROM (
        SELECT *, (SELECT count(*) FROM trip_details WHERE in_window AND pickup_location_id = location_id) AS pickups
        FROM current_zones
    )
), moved AS (
    SELECT tiers.*, next_version
    FROM tiers
    JOIN (
        SELECT location_id, max(source_version) + 1 AS next_version
        FROM zone_master GROUP BY location_id HAVING max(valid_from_date) < '2024-07-01'
    ) USING (location_id)
    WHERE demand_tier IS DISTINCT FROM earned
)
SELECT location_id, valid_from_date, if(earned IS NULL, z.valid_to_date, DATE '2024-07-01') AS valid_to_date,
    z.source_version, z.zone_label, z.demand_tier, if(earned IS NULL, 'kept', 'expired') AS change
FROM zone_master AS z
LEFT JOIN moved USING (location_id, valid_from_date)
UNION ALL
SELECT location_id, DATE '2024-07-01', valid_to_date, next_version, zone_label, earned, 'added' FROM moved
