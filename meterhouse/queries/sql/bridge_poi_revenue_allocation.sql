SELECT poi_id, location_id AS zone_natural_key, poi_category, demand_weight,
    demand_weight / nullif(sum(demand_weight) OVER (PARTITION BY location_id), 0) AS allocation_factor,
    ifnull(trips, 0) * allocation_factor AS allocated_trips,
    ifnull(revenue, 0) * allocation_factor AS allocated_revenue
FROM zone_poi
LEFT JOIN (
    SELECT pickup_location_id, count(*) AS trips, sum(total_amount) AS revenue
    FROM trip_details WHERE in_window AND total_amount > 0 GROUP BY ALL
) ON pickup_location_id = location_id
