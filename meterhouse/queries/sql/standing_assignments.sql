SELECT * FROM trip_assignment QUALIFY assignment_id = max(assignment_id) OVER (PARTITION BY trip_key)
