SELECT *, date_diff('second', date_trunc('second', last_loaded_at), TIMESTAMP '2024-07-03 12:00:00') AS age_seconds,
    CASE WHEN age_seconds IS NULL OR age_seconds > 72 * 3600 THEN 'error' WHEN age_seconds > 36 * 3600 THEN 'warn'
        ELSE 'pass' END AS status
FROM (
    SELECT 'yellow_tripdata' AS table_name, count(*) AS row_count, max(_loaded_at) AS last_loaded_at
    FROM yellow_tripdata
    UNION ALL SELECT 'green_tripdata', count(*), max(_loaded_at) FROM green_tripdata
    UNION ALL SELECT 'zone_master', count(*), max(_loaded_at) FROM zone_master
)
