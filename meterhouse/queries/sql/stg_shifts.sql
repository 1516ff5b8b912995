SELECT s.*, effective_end_ts, shift_date, is_unclosed_shift, online_seconds, odometer_miles
FROM driver_shift AS s
JOIN int_shift_occupancy USING (shift_id)
