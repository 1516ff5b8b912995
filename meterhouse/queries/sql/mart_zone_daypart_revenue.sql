SELECT pickup_date AS trip_date, pickup_location_id, daypart_code,
    count(*) AS trip_count, sum(fare_amount) AS fare_revenue, sum(tip_amount) AS tip_revenue,
    sum(exact_surcharges)::DOUBLE AS surcharge_revenue, sum(tolls_amount) AS toll_revenue,
    ifnull(sum(airport_fee), 0) AS airport_fee_revenue, sum(exact_total)::DOUBLE AS total_revenue
FROM zoned_trips
WHERE in_window AND total_amount > 0
GROUP BY ALL
