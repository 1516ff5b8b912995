SELECT shift_id, online_seconds, online_seconds - unaccounted_seconds AS accounted_seconds,
    -unaccounted_seconds AS excess_seconds, is_unclosed_shift, negative_interval_count
FROM int_shift_occupancy
WHERE unaccounted_seconds < -60
