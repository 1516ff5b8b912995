SELECT *,
    CASE WHEN snow_inches > 0.5 THEN 'snow' WHEN precip_inches > 0.10::DOUBLE THEN 'wet' WHEN temp_avg_f > 80 THEN 'hot'
        WHEN temp_avg_f < 32 THEN 'freezing' ELSE 'fair' END AS weather_class
FROM weather_daily
