SELECT trip_month, service_type, fare_component, rate::DOUBLE AS rate_amount, count(*) AS charge_count,
    count(*) FILTER (round(amount, 2) < rate) AS under_count,
    count(*) FILTER (round(amount, 2) > rate) AS over_count,
    sum(amount)::DOUBLE AS charged_amount,
    round(sum(amount - rate), 2)::DOUBLE AS variance_amount
FROM (
    SELECT trip_month, service_type,
        unnest(['improvement_surcharge', 'mta_tax', 'congestion_surcharge', 'airport_access_fee']) AS fare_component,
        unnest([improvement_surcharge, mta_tax, congestion_surcharge, airport_fee])::DECIMAL(28, 6) AS amount,
        unnest([
            CASE WHEN pickup_date >= '2023-12-01' THEN 1.00 WHEN pickup_date >= '2015-01-01' THEN 0.30 END,
            CASE WHEN pickup_date >= '2009-11-01' THEN 0.50 END,
            CASE WHEN pickup_date >= '2019-02-01' THEN if(service_type = 'yellow', 2.50, 2.75) END,
            CASE WHEN pickup_date >= '2023-12-01' THEN 1.75 WHEN pickup_date >= '2022-09-01' THEN 1.25 END
        ]) AS rate
    FROM trip_details
)
WHERE amount > 0
GROUP BY trip_month, service_type, fare_component, rate
