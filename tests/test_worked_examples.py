"""Test business rule edge cases against hand-calculated values. All trips and people are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from meterhouse.queries import activity, demand, dimensions, finance, fleet, quality
from meterhouse.sources.warehouse import Warehouse
from tests.made_up import (
    make_booking_record,
    compute_trip_key,
    meter_record,
    write_tables,
    make_zone_version,
)

SIGN_ON = datetime(2024, 3, 5, 8)
ZONES = [make_zone_version(location_id) for location_id in (1, 2, 3)]


def shift(name: str, driver: int = 1, hours: int = 2) -> dict:
    end = SIGN_ON + timedelta(hours=hours)
    timestamps = {"shift_start_ts": SIGN_ON, "shift_end_ts": end, "derived_end_ts": end}
    return {"shift_id": name, "driver_id": driver, "vehicle_id": driver, **timestamps}


def assignment(record: dict, shift_id: str, driver: int = 1) -> dict:
    key = compute_trip_key(record)
    return {
        "assignment_id": key,
        "trip_key": key,
        "shift_id": shift_id,
        "driver_id": driver,
        "vehicle_id": driver,
    }


def test_shift_cost_and_margin_by_lease_type(spark, tmp_path):
    leases = {
        1: ("lease_daily", 110.0),
        2: ("lease_weekly", 540.0),
        3: ("owner_operator", 999.0),
        4: ("other", 50.0),
    }
    drivers = [
        {
            "driver_id": driver_id,
            "lease_type": lease_type,
            "lease_rate": rate,
            "revenue_share_pct": 0.15,
        }
        for driver_id, (lease_type, rate) in leases.items()
    ]
    trips = {
        driver_id: meter_record(SIGN_ON, 10 + driver_id, total_amount=200.0)
        for driver_id in leases
    }
    source = write_tables(
        tmp_path,
        yellow_tripdata=trips.values(),
        trip_assignment=[
            assignment(trip, f"S{driver_id}", driver_id)
            for driver_id, trip in trips.items()
        ],
        driver_shift=[shift(f"S{driver_id}", driver_id) for driver_id in leases],
        fleet_driver=drivers,
    )
    shifts_df = fleet.fct_shift(spark, source).orderBy("shift_id")
    metrics = shifts_df.select(
        "shift_cost", "shift_margin", "revenue_per_online_hour"
    ).collect()
    assert metrics == [
        (110, 90, 100),
        (90, 110, 100),
        (30, 170, 100),
        (None, None, 100),
    ]


def test_time_budget_check_tolerates_up_to_60_excess_seconds(spark, tmp_path):
    starts = {
        f"S{seconds}": SIGN_ON - timedelta(seconds=seconds) for seconds in (60, 61)
    }
    events = [
        {"event_id": key, "shift_id": key, "event_ts": ts, "status_code": "BREAK"}
        for key, ts in starts.items()
    ]
    source = write_tables(
        tmp_path, driver_shift=map(shift, starts), driver_status_event=events
    )
    violations_df = quality.dq_time_budget(spark, source).select(
        "shift_id", "accounted_seconds", "excess_seconds"
    )
    assert violations_df.collect() == [("S61", 7261, 61)]


def test_gap_must_exceed_25_minutes_for_break_and_5_hours_for_new_session(
    spark, tmp_path
):
    pickup_times = ("08:00:00", "08:35:00", "09:10:01", "14:20:01", "19:30:02")
    trips = [meter_record(f"2024-03-05 {time}") for time in pickup_times]
    source = write_tables(
        tmp_path,
        yellow_tripdata=trips,
        trip_assignment=[assignment(trip, "S") for trip in trips],
    )
    assert sorted(
        row.gap_seconds for row in activity.break_detection(spark, source).collect()
    ) == [1501, 18000, 18001]
    sessions = (
        activity.shift_sessionize(spark, source).orderBy("pickup_datetime").collect()
    )
    assert [row.shift_seq for row in sessions] == [1, 1, 1, 1, 2]


def test_od_flow_requires_at_least_25_billable_trips(spark, tmp_path):
    def make_trips(zone_id: int, count: int) -> list[dict]:
        return [
            meter_record(SIGN_ON + timedelta(hours=offset), dolocationid=zone_id)
            for offset in range(count)
        ]

    refund = meter_record(SIGN_ON, dolocationid=3, total_amount=-12.0)
    source = write_tables(
        tmp_path,
        yellow_tripdata=[*make_trips(2, 25), *make_trips(3, 24) * 2, refund],
        zone_master=ZONES,
    )
    (flow,) = demand.agg_od_flow_matrix(spark, source).collect()
    assert (
        flow.dest_location_id,
        flow.trip_count,
        flow.total_revenue,
        flow.avg_corridor_mph,
    ) == (2, 25, 300, 12)


def test_revenue_components_add_up_to_the_total(spark, tmp_path):
    charges = {
        "extra": 1.0,
        "mta_tax": 0.5,
        "improvement_surcharge": 0.3,
        "congestion_surcharge": 2.5,
    }
    all_charges_trip = meter_record(
        SIGN_ON, **charges, tolls_amount=6.94, airport_fee=1.75, total_amount=25.49
    )
    source = write_tables(
        tmp_path,
        yellow_tripdata=[all_charges_trip, meter_record(SIGN_ON)],
        zone_master=ZONES,
    )
    components = (
        finance.mart_revenue_component_bridge(spark, source)
        .orderBy("component_order")
        .collect()
    )
    assert [row.component_amount for row in components] == [
        20,
        4,
        6.94,
        1,
        0.5,
        0.3,
        2.5,
        1.75,
        0.5,
    ]
    assert {row.total_amount for row in components} == {37.49}
    assert sum(row.component_share for row in components) == pytest.approx(1)


def test_trips_match_fare_regime_by_pickup_date(spark, tmp_path):
    surcharges = {
        "2023-11-30 23:59": 1.0,
        "2023-12-01": 0.3,
        "2024-01-01": 1.0,
        "2024-01-02": 0.0,
        "2014-12-31": 0.3,
    }
    records = [
        meter_record(pickup, improvement_surcharge=amount)
        for pickup, amount in surcharges.items()
    ]
    green_trip = meter_record("2024-01-05", fleet="green", congestion_surcharge=2.5)
    source = write_tables(
        tmp_path, yellow_tripdata=records * 2, green_tripdata=[green_trip]
    )
    regimes_df = dimensions.dim_fare_regime(spark, source)
    matched_df = regimes_df.where("trip_count > 0").select(
        "fare_regime_key", "is_current_regime", "trip_count"
    )
    assert sorted(matched_df.collect()) == [
        ("CON-2019G", True, 1),
        ("IMP-2015", False, 1),
        ("IMP-2023", True, 2),
    ]
    assert regimes_df.count() == 7


def test_finance_reconciliation_assigns_every_record_a_disposition(spark, tmp_path):
    records = [
        *[meter_record(SIGN_ON)] * 3,
        meter_record(SIGN_ON, _source_file="b.parquet"),
        *(meter_record(SIGN_ON, total_amount=total) for total in (None, -12.0, 0.0)),
        meter_record(SIGN_ON, pulocationid=9),
        meter_record("2024-07-01", total_amount=None),
    ]
    source = write_tables(tmp_path / "raw", yellow_tripdata=records, zone_master=ZONES)
    reconciliation = finance.finance_trip_reconciliation(
        spark, source, str(tmp_path)
    ).collect()
    assert {
        row.disposition: (row.trip_month.month, row.row_count, row.total_amount)
        for row in reconciliation
    } == {
        "reported": (3, 1, 12),
        "repeat": (3, 3, 36),
        "missing_total": (3, 1, None),
        "refund": (3, 1, -12),
        "zero_total": (3, 1, 0),
        "no_zone": (3, 1, 12),
        "outside_window": (7, 1, None),
    }
    assert (
        sum(
            row.row_count
            for row in Warehouse(spark, str(tmp_path))
            .read("finance.excluded_records")
            .collect()
        )
        == 8
    )


def test_for_hire_feed_deduplicates_corrected_bookings_and_keeps_refunds(
    spark, tmp_path
):
    ts = "2024-05-05 09:00"
    bookings = [
        make_booking_record(ts),
        make_booking_record(
            ts,
            hvfhs_license_num="hv1 ",
            base_passenger_fare=22.0,
            tips=3.0,
            _source_file="b.parquet",
        ),
        make_booking_record(ts, base_passenger_fare=-20.0),
        make_booking_record(ts, hvfhs_license_num="HV2", base_passenger_fare=7.0),
        make_booking_record(ts, trip_miles=3.5, base_passenger_fare=8.0),
    ]
    source = write_tables(
        tmp_path / "raw",
        for_hire_tripdata=bookings,
        yellow_tripdata=[meter_record(ts)] * 2,
    )
    volume_df = demand.for_hire_feed_onboarding(spark, source, str(tmp_path))
    assert volume_df.collect() == [(date(2024, 5, 5), 1, None, None, 1, 0, 4, 0.8)]
    staged_df = Warehouse(spark, str(tmp_path)).read("staging.for_hire_trips")
    assert sorted(row.fare_amount for row in staged_df.collect()) == [-20, 7, 8, 20]
