-- Each trip's band in each seed; 0 where none holds its value.
SELECT trip_key, v.seed, ifnull(band_order, 0) AS band_order
FROM (
    SELECT trip_key, unnest(['distance', 'duration', 'fare', 'daypart']) AS seed,
        unnest([trip_distance, trip_seconds / 60, total_amount, pickup_hour]) AS measured
    FROM trip_details
) AS v
LEFT JOIN band_edges AS e ON e.seed = v.seed AND lower_edge <= measured AND measured < upper_edge
