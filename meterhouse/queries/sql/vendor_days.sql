-- The vendor version in force on each day that has trips.
SELECT v.*, day, md5(concat(vendor_id, '|', valid_from_date)) AS vendor_key
FROM vendor_master AS v
JOIN (SELECT DISTINCT pickup_date AS day FROM trip_details) ON valid_from_date <= day AND day < valid_to_date
QUALIFY valid_from_date = max(valid_from_date) OVER (PARTITION BY vendor_id, day)
