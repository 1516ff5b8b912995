SELECT trip_key, t.vehicle_id, t.shift_id AS recorded_shift_id, s.shift_id, s.driver_id,
    (s.shift_id = t.shift_id) IS TRUE AS is_recorded_shift
FROM assigned_trips AS t
LEFT JOIN driver_shift AS s ON s.vehicle_id = t.vehicle_id
    AND shift_start_ts <= pickup_datetime AND ifnull(shift_end_ts, derived_end_ts) >= dropoff_datetime
