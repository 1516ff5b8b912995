"""Manually maintained lookup tables: payment methods, rate plans, fleets, boroughs and surcharge rates."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from meterhouse.sources.inline import create_inline_table

# Sentinel end date that marks the current version of a master data record.
OPEN_END_DATE = date(2099, 12, 31)

AIRPORT_ZONES = (1, 132, 138)
UNRESOLVED_BOROUGHS = ("Unknown", "N/A")
BOROUGHS = (
    "Corvane",
    "Eldermoor",
    "Quillhaven",
    "Brask Heights",
    "Tessim Island",
    "Ouvré Field",
    *UNRESOLVED_BOROUGHS,
)
DEMAND_TIERS = ("very_high", "high", "moderate", "low")
STATUS_CODES = ("LOGIN", "AVAILABLE", "DISPATCHED", "ON_TRIP", "BREAK", "LOGOUT")
LEASE_TYPES = ("lease_daily", "lease_weekly", "owner_operator")


class PaymentMethod(NamedTuple):
    """Settlement terms for a meter payment code."""

    payment_type: int
    payment_method_name: str
    settlement_class: str
    tip_is_captured: bool
    settlement_days: int
    processor_fee_pct: float
    counts_as_revenue: bool


# Meter payment codes and their settlement terms.
PAYMENT_METHODS = (
    PaymentMethod(0, "Flex Fare trip", "electronic", True, 1, 0.025, True),
    PaymentMethod(1, "Credit card", "electronic", True, 2, 0.029, True),
    PaymentMethod(2, "Cash", "cash", False, 0, 0.0, True),
    PaymentMethod(3, "No charge", "waived", False, 0, 0.0, False),
    PaymentMethod(4, "Dispute", "contested", False, 30, 0.0, False),
    PaymentMethod(5, "Unknown", "unknown", False, 0, 0.0, False),
    PaymentMethod(6, "Voided trip", "voided", False, 0, 0.0, False),
)
CASH_PAYMENT_TYPE = 2
PAYMENT_TYPES = [method.payment_type for method in PAYMENT_METHODS]
TIP_CAPTURING_TYPES = [
    method.payment_type for method in PAYMENT_METHODS if method.tip_is_captured
]
REVENUE_TYPES = [
    method.payment_type for method in PAYMENT_METHODS if method.counts_as_revenue
]

# Rate codes and labels as documented by the publisher.
RATE_CODES = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
}
UNDOCUMENTED_RATE_CODE = 99

# Rate plans: (code, name, is flat fare, flat fare amount, is airport plan, is metered baseline, pricing model).
RATE_PLANS = (
    (1, "Standard metered", False, None, False, True, "meter"),
    (2, "JFK flat fare", True, 70.0, True, True, "flat"),
    (3, "Newark", False, None, True, True, "meter_plus"),
    (4, "Nassau or Westchester", False, None, False, True, "meter_plus"),
    (5, "Negotiated fare", False, None, False, False, "negotiated"),
    (6, "Group ride", True, None, False, False, "flat"),
    (99, "Undocumented code", False, None, False, False, "unknown"),
)

# Fleets: (key, name, street hails allowed at airports, street hails allowed in the city core).
SERVICE_TYPES = (
    ("yellow", "Yellow medallion", True, True),
    ("green", "Green boro taxi", False, False),
)

# Regulated surcharges: (code, fare component, dollars per trip, fleet, valid from, valid to).
FARE_REGIMES = (
    (
        "IMP-2015",
        "improvement_surcharge",
        0.30,
        "all",
        date(2015, 1, 1),
        date(2023, 12, 1),
    ),
    (
        "IMP-2023",
        "improvement_surcharge",
        1.00,
        "all",
        date(2023, 12, 1),
        OPEN_END_DATE,
    ),
    ("MTA-2009", "mta_tax", 0.50, "all", date(2009, 11, 1), OPEN_END_DATE),
    (
        "CON-2019Y",
        "congestion_surcharge",
        2.50,
        "yellow",
        date(2019, 2, 1),
        OPEN_END_DATE,
    ),
    (
        "CON-2019G",
        "congestion_surcharge",
        2.75,
        "green",
        date(2019, 2, 1),
        OPEN_END_DATE,
    ),
    (
        "APT-2022",
        "airport_access_fee",
        1.25,
        "yellow",
        date(2022, 9, 1),
        date(2023, 12, 1),
    ),
    (
        "APT-2023",
        "airport_access_fee",
        1.75,
        "yellow",
        date(2023, 12, 1),
        OPEN_END_DATE,
    ),
)


def payment_methods(spark: SparkSession) -> DataFrame:
    """Return one row per payment code."""
    schema = """payment_type bigint, payment_method_name string, settlement_class string, tip_is_captured boolean,
        settlement_days int, processor_fee_pct double, counts_as_revenue boolean"""
    return create_inline_table(spark, PAYMENT_METHODS, schema)


def rate_codes(spark: SparkSession) -> DataFrame:
    """Return one row per documented rate code."""
    return create_inline_table(
        spark, RATE_CODES.items(), "rate_code_id bigint, rate_code_desc string"
    )


def rate_plans(spark: SparkSession) -> DataFrame:
    """Return one row per rate plan, including the undocumented code."""
    schema = """rate_code_id bigint, rate_plan_name string, is_flat_fare boolean, flat_fare_amount double,
        is_airport_plan boolean, is_metered_baseline boolean, pricing_model string"""
    return create_inline_table(spark, RATE_PLANS, schema)


def service_types(spark: SparkSession) -> DataFrame:
    """Return one row per fleet."""
    schema = "service_type string, service_type_name string, may_serve_airports boolean, may_serve_core boolean"
    return create_inline_table(spark, SERVICE_TYPES, schema)


def fare_regimes(spark: SparkSession) -> DataFrame:
    """Return one row per surcharge rate and validity period."""
    schema = """regime_code string, fare_component string, rate_amount double, applies_to_fleet string,
        valid_from_date date, valid_to_date date"""
    return create_inline_table(spark, FARE_REGIMES, schema)
