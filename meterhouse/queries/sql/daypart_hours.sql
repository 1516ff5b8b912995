SELECT hour_of_day,
    CASE WHEN hour_of_day < 5 OR hour_of_day = 23 THEN 'LATE' WHEN hour_of_day < 7 THEN 'EARLY'
        WHEN hour_of_day < 10 THEN 'AMPEAK' WHEN hour_of_day < 16 THEN 'MID' WHEN hour_of_day < 20 THEN 'PMPEAK'
        ELSE 'EVE' END AS daypart_code
FROM range(24) AS hours(hour_of_day)
