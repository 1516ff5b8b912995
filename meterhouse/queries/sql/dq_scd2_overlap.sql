SELECT *, if(valid_to_date > next_from_date, 'overlap', 'gap') AS problem,
    abs(valid_to_date - next_from_date) AS span_days,
    (SELECT count(*) FROM trip_details
     WHERE if(dimension = 'zone', pickup_location_id, vendor_id) = natural_key
        AND (pickup_date < valid_to_date) <> (pickup_date < next_from_date)) AS affected_trips
FROM (
    SELECT *, lead(valid_from_date) OVER (PARTITION BY dimension, natural_key ORDER BY valid_from_date)
        AS next_from_date
    FROM (
        SELECT 'zone' AS dimension, location_id AS natural_key, valid_from_date, valid_to_date FROM zone_master
        UNION ALL SELECT 'vendor', vendor_id, valid_from_date, valid_to_date FROM vendor_master
    )
)
WHERE valid_to_date <> next_from_date
