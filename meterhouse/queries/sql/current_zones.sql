SELECT *, md5(concat(location_id, '|', valid_from_date)) AS zone_key
FROM zone_master
WHERE valid_to_date = DATE '2099-12-31'
QUALIFY valid_from_date = max(valid_from_date) OVER (PARTITION BY location_id)
