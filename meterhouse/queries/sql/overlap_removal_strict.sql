WITH RECURSIVE queue AS MATERIALIZED (
    SELECT trip_key, vehicle_id, pickup_datetime, dropoff_datetime,
        row_number() OVER (PARTITION BY vehicle_id ORDER BY pickup_datetime, dropoff_datetime, trip_key) AS turn
    FROM assigned_trips
    WHERE is_candidate
), walk AS (
    SELECT trip_key, vehicle_id, turn, trip_key AS holder, dropoff_datetime AS held_until FROM queue WHERE turn = 1
    UNION ALL
    SELECT q.trip_key, q.vehicle_id, q.turn, if(pickup_datetime >= held_until, q.trip_key, holder),
        if(pickup_datetime >= held_until, dropoff_datetime, held_until)
    FROM walk
    JOIN queue AS q ON q.vehicle_id = walk.vehicle_id AND q.turn = walk.turn + 1
)
SELECT trip_key, vehicle_id, holder = trip_key AS is_kept, nullif(holder, trip_key) AS blocked_by FROM walk
