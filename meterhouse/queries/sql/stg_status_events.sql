SELECT *, (epoch(date_trunc('second', received_ts)) - epoch(date_trunc('second', event_ts)))::BIGINT AS skew_seconds,
    status_code = 'ON_TRIP' AS is_occupied, status_code = 'AVAILABLE' OR status_code = 'DISPATCHED' AS is_available
FROM driver_status_event
