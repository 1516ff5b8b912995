SELECT md5(concat(location_id, '|', valid_from_date)) AS zone_key, location_id AS zone_natural_key,
    source_version AS zone_version, valid_from_date, valid_to_date,
    valid_to_date = DATE '2099-12-31' AS is_current_version, zone_label AS zone_name, borough_name, reporting_region,
    zone_class, demand_tier, is_airport_zone, is_congestion_zone,
    borough_name IN ('Unknown', 'N/A') AS is_unresolved_zone,
    count(poi_id) AS poi_count,
    string_agg(DISTINCT poi_category, ',' ORDER BY poi_category) AS poi_categories
FROM zone_master
LEFT JOIN zone_poi USING (location_id)
GROUP BY ALL
