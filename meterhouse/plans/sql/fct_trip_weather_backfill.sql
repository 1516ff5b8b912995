SELECT trip_key, pickup_date, total_amount, z.borough_name AS pickup_borough, observation_id, temp_avg_f, precip_inches,
    snow_inches, weather_class
FROM trip_details
LEFT JOIN zone_days AS z ON location_id = pickup_location_id AND day = pickup_date
LEFT JOIN classed_weather AS w ON obs_date = pickup_date AND w.borough_name = z.borough_name
