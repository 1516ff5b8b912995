SELECT month_start_date, vehicle_key, garage_key, trip_count, online_hours, gross_revenue, occupancy_rate,
    revenue_per_online_hour, online_hours < 40 AS is_below_ranking_floor,
    rank() OVER (one_month ORDER BY -earning NULLS LAST) AS fleet_rank,
    rank() OVER (PARTITION BY month_start_date, garage_key ORDER BY -earning NULLS LAST) AS garage_rank,
    ntile(4) OVER (one_month ORDER BY earning NULLS LAST, vehicle_key) AS revenue_quartile,
    percent_rank() OVER (one_month ORDER BY round(occupancy_rate, 9) NULLS LAST) AS occupancy_percentile
FROM (SELECT *, round(revenue_per_online_hour, 9) AS earning FROM agg_vehicle_monthly)
WINDOW one_month AS (PARTITION BY month_start_date)
