-- Each trip's flags with the key and the overall verdict of their combination.
SELECT md5(concat(
        is_billable, '|', is_refund, '|', is_zero_distance, '|', is_implausibly_short, '|', is_implausibly_fast, '|',
        is_negative_duration, '|', is_zero_passenger, '|', is_missing_passenger_count, '|', is_sparse_vendor_feed, '|',
        is_unresolved_pickup_zone, '|', is_undocumented_rate_code, '|', is_missing_airport_fee
    )) AS trip_quality_key,
    * EXCLUDE (faults),
    CASE WHEN list_contains(faults, true) THEN false WHEN list_count(faults) = 6 THEN true END AS is_clean_trip
FROM (
    SELECT *, [NOT is_billable, is_zero_distance, is_implausibly_short, is_implausibly_fast, is_negative_duration,
        is_unresolved_pickup_zone] AS faults
    FROM int_trip_quality_flags
)
