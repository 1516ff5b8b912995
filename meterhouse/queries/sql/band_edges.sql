SELECT seed, band::INTEGER AS band_order, edges[band]::DOUBLE AS lower_edge, edges[band + 1]::DOUBLE AS upper_edge
FROM (
    SELECT *, unnest(range(1, len(edges))) AS band
    FROM (VALUES
        ('distance', [0, 1, 3, 6, 12, 20, 9999]), ('duration', [0, 5, 15, 30, 60, 99999]),
        ('fare', [0, 10, 25, 50, 80, 999999]), ('daypart', range(25))
    ) AS lists(seed, edges)
)
