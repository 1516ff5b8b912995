SELECT b.seed, b.band_order, lower_edge, upper_edge, daypart_code, count(trip_key) AS trip_count
FROM (SELECT * FROM band_edges UNION SELECT seed, 0, NULL, NULL FROM band_edges) AS b
LEFT JOIN daypart_hours ON b.seed = 'daypart' AND hour_of_day = lower_edge
LEFT JOIN banded_trips USING (seed, band_order)
GROUP BY ALL
