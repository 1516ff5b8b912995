-- The zone version in force on each day that has trips.
SELECT z.*, day, md5(concat(location_id, '|', valid_from_date)) AS zone_key
FROM zone_master AS z
JOIN (SELECT DISTINCT pickup_date AS day FROM trip_details) ON valid_from_date <= day AND day < valid_to_date
QUALIFY valid_from_date = max(valid_from_date) OVER (PARTITION BY location_id, day)
