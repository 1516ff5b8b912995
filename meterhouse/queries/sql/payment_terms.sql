SELECT payment_type::BIGINT AS payment_type, payment_method_name, settlement_class,
    payment_type <= 1 AS tip_is_captured, settlement_days, fee::DOUBLE AS processor_fee_pct,
    payment_type <= 2 AS counts_as_revenue
FROM (VALUES
    (0, 'Flex Fare trip', 'electronic', 1, 0.025), (1, 'Credit card', 'electronic', 2, 0.029),
    (2, 'Cash', 'cash', 0, 0), (3, 'No charge', 'waived', 0, 0), (4, 'Dispute', 'contested', 30, 0),
    (5, 'Unknown', 'unknown', 0, 0), (6, 'Voided trip', 'voided', 0, 0)
) AS terms(payment_type, payment_method_name, settlement_class, settlement_days, fee)
