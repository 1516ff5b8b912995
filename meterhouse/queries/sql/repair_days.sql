SELECT maintenance_id, vehicle_id, started_date + unnest(range(down_days))::INTEGER AS day FROM maintenance_event
