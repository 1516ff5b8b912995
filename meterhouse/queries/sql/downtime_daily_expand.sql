SELECT vehicle_id, date_trunc('month', day)::DATE AS month_start_date, count(DISTINCT day) AS down_days,
    count(*) AS booked_days, count(DISTINCT maintenance_id) AS repair_count,
    max(dayofmonth(last_day(day))) AS calendar_days,
    max(dayofmonth(last_day(day))) - count(DISTINCT day) AS available_days
FROM repair_days
GROUP BY ALL
