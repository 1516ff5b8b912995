WITH lefts AS (
    SELECT unnest(['trip_zone', 'trip_vendor']) AS join_name, unnest([pulocationid, vendorid])::VARCHAR AS code
    FROM yellow_tripdata
    UNION ALL
    SELECT unnest(['event_assignment', 'event_trip']), unnest([shift_id, zone_id::VARCHAR]) FROM driver_status_event
), rights AS (
    SELECT join_name, code, count(*) AS copies
    FROM (
        SELECT 'trip_zone' AS join_name, location_id::VARCHAR AS code FROM zone_master
        UNION ALL SELECT 'trip_vendor', vendor_id::VARCHAR FROM vendor_master
        UNION ALL SELECT 'event_assignment', shift_id FROM trip_assignment
        UNION ALL SELECT 'event_trip', pulocationid::VARCHAR FROM yellow_tripdata
    )
    GROUP BY ALL
)
SELECT *, ifnull(joined_rows / nullif(left_rows, 0), 0) AS row_multiplication,
    ifnull(100 * unmatched_rows / nullif(left_rows, 0), 0) AS unmatched_pct
FROM (
    SELECT join_name, coalesce(COLUMNS(* EXCLUDE (join_name)), 0)::BIGINT
    FROM (SELECT unnest(['trip_zone', 'trip_vendor', 'event_assignment', 'event_trip']) AS join_name)
    LEFT JOIN (
        SELECT join_name, count(*) AS left_rows, count(*) - count(lefts.code) AS left_null_keys,
            count(DISTINCT lefts.code) AS left_distinct_keys, sum(copies) AS joined_rows, count(copies) AS matched_rows,
            count(*) - count(copies) AS unmatched_rows, count(DISTINCT rights.code) AS distinct_keys_after
        FROM lefts LEFT JOIN rights USING (join_name, code) GROUP BY ALL
    ) USING (join_name)
    LEFT JOIN (
        SELECT join_name, max(copies) FILTER (code IS NOT NULL) AS max_matches_per_key, sum(copies) AS right_rows,
            count(code) AS right_distinct_keys
        FROM rights GROUP BY ALL
    ) USING (join_name)
)
