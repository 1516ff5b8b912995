SELECT fare_regime_key, fare_component, rate::DOUBLE AS rate_amount, applies_to_fleet, valid_from_date, valid_to_date,
    valid_to_date = DATE '2099-12-31' AS is_current_regime,
    (
        SELECT count(*) FROM trip_details
        WHERE applies_to_fleet IN ('all', service_type)
            AND valid_from_date <= pickup_date AND pickup_date < valid_to_date
            AND CASE fare_component
                WHEN 'improvement_surcharge' THEN improvement_surcharge WHEN 'mta_tax' THEN mta_tax
                WHEN 'congestion_surcharge' THEN congestion_surcharge ELSE airport_fee
            END > 0
    ) AS trip_count
FROM (
    VALUES
        ('IMP-2015', 'improvement_surcharge', 0.30, 'all', DATE '2015-01-01', DATE '2023-12-01'),
        ('IMP-2023', 'improvement_surcharge', 1.00, 'all', DATE '2023-12-01', DATE '2099-12-31'),
        ('MTA-2009', 'mta_tax', 0.50, 'all', DATE '2009-11-01', DATE '2099-12-31'),
        ('CON-2019Y', 'congestion_surcharge', 2.50, 'yellow', DATE '2019-02-01', DATE '2099-12-31'),
        ('CON-2019G', 'congestion_surcharge', 2.75, 'green', DATE '2019-02-01', DATE '2099-12-31'),
        ('APT-2022', 'airport_access_fee', 1.25, 'yellow', DATE '2022-09-01', DATE '2023-12-01'),
        ('APT-2023', 'airport_access_fee', 1.75, 'yellow', DATE '2023-12-01', DATE '2099-12-31')
) AS regimes (fare_regime_key, fare_component, rate, applies_to_fleet, valid_from_date, valid_to_date)
