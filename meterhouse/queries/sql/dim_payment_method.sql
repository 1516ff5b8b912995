SELECT *, (SELECT count(*) FROM trip_details AS t WHERE t.payment_type = p.payment_type) AS trip_count
FROM payment_terms AS p
