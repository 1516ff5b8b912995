WITH seen AS (
    SELECT *
    FROM (SELECT *, unnest([1, 2, 3]) AS load_run FROM trip_records)
    WHERE load_run = 3 OR _loaded_at < if(load_run = 1, DATE '2024-03-15', DATE '2024-05-15')
    QUALIFY preference = min(preference) OVER (PARTITION BY load_run, trip_key)
), marks AS (
    -- Each run stores its newest trip unless a newer one is stored, so earlier runs' newest is the mark.
    SELECT run, greatest((SELECT max(pickup_datetime) FROM seen WHERE load_run < run), TIMESTAMP '1900-01-01') AS mark
    FROM range(1, 4) AS runs(run)
)
SELECT trip_key, service_type_key, seen.pickup_datetime, pickup_date, pickup_zone_key, dropoff_zone_key, shift_id,
    seen.fare_amount, seen.tip_amount, seen.total_amount, seen.total_amount > 0 AS is_billable, load_run
FROM seen
JOIN marks ON run = load_run AND seen.pickup_datetime > mark
JOIN fct_trip USING (trip_key)
QUALIFY load_run = max(load_run) OVER (PARTITION BY trip_key)
