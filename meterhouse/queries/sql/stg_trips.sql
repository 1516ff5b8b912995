SELECT s.* EXCLUDE (_load_id, _source_file), airport_fee, ehail_fee, trip_type, pickup_date, pickup_hour, trip_seconds,
    avg_mph
FROM silver_trips AS s
JOIN int_trips_enriched USING (trip_key)
