-- The trips whose pickup zone has a version in force, with that version.
SELECT t.*, z.zone_label AS zone_name, z.borough_name, z.reporting_region, z.zone_class, z.is_airport_zone,
    z.valid_to_date
FROM trip_details AS t
JOIN zone_days AS z ON z.location_id = t.pickup_location_id AND z.day = t.pickup_date
