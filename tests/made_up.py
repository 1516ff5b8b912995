"""Small raw tables for tests. All people, places and amounts are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from meterhouse.sources.lookups import OPEN_END_DATE, STATUS_CODES
from meterhouse.sources.raw import TIME_PREFIXES
from meterhouse.sources.schemas import RAW_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_rows(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write rows to Parquet using a raw table's schema, filling missing columns with null."""
    columns = (column.split() for column in RAW_SCHEMAS[table_name].split(","))
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(output_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all raw tables to a directory and return its path. Omitted tables are written empty."""
    for name in RAW_SCHEMAS:
        write_rows(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def meter_record(
    pickup: str | datetime,
    minutes: float = 10,
    fleet: str = "yellow",
    **columns: object,
) -> dict:
    """Build a default meter record, with overrides from ``columns``."""
    start = datetime.fromisoformat(pickup) if isinstance(pickup, str) else pickup
    return {
        "vendorid": 1,
        f"{TIME_PREFIXES[fleet]}_pickup_datetime": start,
        f"{TIME_PREFIXES[fleet]}_dropoff_datetime": start + timedelta(minutes=minutes),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "ratecodeid": 1,
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "tip_amount": 2.0,
        "total_amount": 12.0,
        "_load_id": "run",
        "_source_file": "a.parquet",
        "_loaded_at": datetime(2024, 7, 2),
        **columns,
    }


def make_booking_record(pickup: str, **columns: object) -> dict:
    """Build a default for-hire booking record, with overrides from ``columns``."""
    start = datetime.fromisoformat(pickup)
    return {
        "hvfhs_license_num": "HV1",
        "pickup_datetime": start,
        "dropoff_datetime": start + timedelta(minutes=20),
        "pulocationid": 1,
        "dolocationid": 2,
        "trip_miles": 3.0,
        "base_passenger_fare": 20.0,
        "tips": 0.0,
        "_source_file": "a.parquet",
        **columns,
    }


def compute_trip_key(record: Mapping, fleet: str = "yellow") -> str:
    """Compute a record's trip key without Spark."""

    def round_two_decimals(value: float | None) -> Decimal | None:
        return (
            None
            if value is None
            else Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP) + 0
        )

    times = (
        record[f"{TIME_PREFIXES[fleet]}_{event}_datetime"].replace(microsecond=0)
        for event in ("pickup", "dropoff")
    )
    amounts = (
        round_two_decimals(record[name]) for name in ("trip_distance", "total_amount")
    )
    parts = (
        fleet,
        record["vendorid"],
        *times,
        record["pulocationid"],
        record["dolocationid"],
        *amounts,
    )
    return hashlib.md5(
        "|".join("" if part is None else str(part) for part in parts).encode()
    ).hexdigest()


def make_zone_version(
    location_id: int,
    start: str = "2020-01-01",
    end: str | None = None,
    **columns: object,
) -> dict:
    """Build an SCD Type 2 zone record, which is current unless ``end`` is given."""
    return {
        "location_id": location_id,
        "borough_name": "North",
        "zone_label": f"Zone {location_id}",
        "valid_from_date": date.fromisoformat(start),
        "valid_to_date": date.fromisoformat(end) if end else OPEN_END_DATE,
        "source_version": 1,
        "_loaded_at": datetime(2024, 6, 28),
        **columns,
    }


class DirtyDataGenerator:
    """Generate raw tables far dirtier than real data, with low cardinality to force ties and edge cases.

    Keys are skewed: a third of all rows share one zone, vehicle, driver, shift or trip. Amounts include
    half cents, timestamps have fractional seconds, and validity periods overlap.
    """

    DAYS = (
        *(
            "1969-12-31",
            "2009-01-01",
            "2023-06-05",
            "2023-12-31",
            "2024-01-01",
            "2024-01-31",
            "2024-02-01",
        ),
        *(
            "2024-02-29",
            "2024-03-10",
            "2024-03-17",
            "2024-03-18",
            "2024-04-15",
            "2024-05-20",
            "2024-05-31",
        ),
        *("2024-06-01", "2024-06-19", "2024-06-30", "2024-07-01"),
    )
    BOROUGHS = ("North", "North", "Süd", "north ", "", "Unknown", "N/A", None)
    LABELS = (
        "Dock",
        'The "Loop", east',
        " padded ",
        "two\nlines",
        "back\\slash",
        "",
        "N/A",
        None,
    )

    def __init__(self, seed: int = 1) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, list[dict]]:
        """Generate rows for all raw tables, keyed by table name."""
        yellow = self.records("yellow", 1200)
        green = self.records("green", 300)
        keys = [compute_trip_key(record) for record in yellow] + [
            compute_trip_key(record, "green") for record in green[:20]
        ]
        return {
            "yellow_tripdata": yellow + [meter_record("2024-03-18 08:00")] * 700,
            "green_tripdata": green,
            "trip_assignment": [
                self.assignment(index, self.pick([*keys, "unknown", ""]))
                for index in range(1100)
            ],
            "driver_shift": [self.shift(index) for index in range(1, 70)],
            "driver_status_event": [self.event(index) for index in range(1500)],
            "fleet_driver": [self.person(driver_id) for driver_id in range(1, 28)],
            "fleet_vehicle": [self.vehicle(vehicle_id) for vehicle_id in range(1, 19)],
            "maintenance_event": [self.repair(index) for index in range(60)],
            "zone_master": [
                row
                for zone_id in (*range(1, 12), 132)
                for row in self.zone_history(zone_id)
            ],
            "vendor_master": [
                row for vendor_id in (1, 2, 6) for row in self.vendor_history(vendor_id)
            ],
            "zone_poi": [self.place(index) for index in range(25)],
            "weather_daily": [
                self.weather(day, borough)
                for day in self.DAYS[::2]
                for borough in ("North", "Süd", "")
            ],
            "for_hire_tripdata": [self.booking() for _ in range(600)],
        }

    def booking(self) -> dict:
        return make_booking_record(
            f"{self.pick(self.DAYS[3:7])} 09:00:00.{self.pick([0, 5])}",
            hvfhs_license_num=self.pick(["HV1", "hv1", "HV1 ", "HV2", None]),
            pulocationid=self.pick([1, 1, 99]),
            dolocationid=self.pick([2, None]),
            trip_miles=self.pick([3.0, 3.004, None]),
            base_passenger_fare=self.pick([20.0, 22.0, -20.0, 0.0, None]),
            tips=self.pick([0.0, 2.0, -2.0, None]),
            _source_file=self.pick(["a.parquet", "b.parquet"]),
        )

    def hot(self, num_keys: int) -> int:
        return 1 if self.random.random() < 1 / 3 else self.random.randint(2, num_keys)

    def day(self) -> date:
        return date.fromisoformat(self.pick(self.DAYS))

    def time(self) -> datetime:
        offset = timedelta(
            minutes=5 * self.random.randrange(288),
            microseconds=self.pick([0, 0, 0, 1, 900_000]),
        )
        return datetime.fromisoformat(self.pick(self.DAYS)) + offset

    def corrections(self) -> dict:
        return {
            "passenger_count": self.pick([None, 0, 1, 1, 1]),
            "ratecodeid": self.pick([None, 1, 1, 2, 5, 7, 99]),
            "store_and_fwd_flag": self.pick([None, "N", "N", "Y"]),
            "payment_type": self.pick([None, 0, 1, 1, 2, 4, 5, 9]),
            "fare_amount": self.pick([None, 0.0, -7.3, 7.3, 12.1, 30.005]),
            "extra": self.pick([None, 0.0, 1.0]),
            "mta_tax": self.pick([None, 0.5, 0.495, -0.5]),
            "tip_amount": self.pick([None, 0.0, 2.19, 2.2, 2.21]),
            "tolls_amount": self.pick([None, None, 0.0]),
            "improvement_surcharge": self.pick([None, 0.3, 1.0]),
            "congestion_surcharge": self.pick([None, None, 2.5, 2.75]),
            "airport_fee": self.pick([None, 0.0, 1.25, 1.75, -1.75]),
            "ehail_fee": self.pick([None, 1.95]),
            "trip_type": self.pick([None, 1, 2]),
            "_load_id": self.pick(["run 1", "run 2"]),
            "_source_file": self.pick(
                ["a.parquet", "B late+1.parquet", "é 100%.parquet"]
            ),
            "_loaded_at": self.pick(
                [datetime(2024, month, 15) for month in (2, 3, 5, 6, 7)]
            ),
        }

    def records(self, fleet: str, count: int) -> list[dict]:
        rows = []
        for _ in range(count):
            pickup = self.time()
            record = meter_record(
                pickup,
                self.pick(
                    [
                        -3000,
                        -1,
                        0,
                        0.25,
                        0.5,
                        2.25,
                        5,
                        5,
                        10,
                        15,
                        35,
                        60,
                        355,
                        360,
                        900_000,
                    ]
                ),
                fleet,
                vendorid=self.pick([None, 1, 2, 6, 9]),
                pulocationid=self.pick([self.hot(13), self.hot(3), 132]),
                dolocationid=self.pick([1, self.hot(13)]),
                trip_distance=self.pick(
                    [None, 0.0, -0.0, 1.0, 1.005, 2.675, 3.0, 20.0, 9999.0]
                ),
                total_amount=self.pick(
                    [
                        None,
                        0.0,
                        -0.001,
                        0.004,
                        -12.1,
                        7.3,
                        10.0,
                        12.1,
                        12.105,
                        80.0,
                        999999.0,
                    ]
                ),
                **self.corrections(),
            )
            record["_loaded_at"] = max(record["_loaded_at"], pickup)
            rows.append(record)
            if self.random.random() < 0.3:
                resent = record | dict(
                    self.random.sample(sorted(self.corrections().items()), 3)
                )
                resent["_loaded_at"] = max(resent["_loaded_at"], pickup)
                resent[f"{TIME_PREFIXES[fleet]}_pickup_datetime"] = self.pick(
                    [pickup, pickup.replace(microsecond=7)]
                )
                if record["total_amount"] == 12.1:
                    resent["total_amount"] = self.pick([12.096, 12.104])
                rows.append(resent)
        return rows

    def who(self) -> dict:
        return {
            "shift_id": f"S{self.hot(75)}",
            "driver_id": self.hot(30),
            "vehicle_id": self.hot(20),
        }

    def assignment(self, index: int, trip_key: str) -> dict:
        return self.who() | {
            "assignment_id": f"A{index}",
            "trip_key": trip_key,
            "assigned_ts": self.time(),
            "assignment_method": self.pick([None, "auto"]),
        }

    def shift(self, index: int) -> dict:
        start = self.time()
        durations = [
            timedelta(hours=hours) for hours in (-30, 0, 8, 8, 20, 40, 5000, 700_000)
        ]
        return self.who() | {
            "shift_id": f"S{index if index < 66 else index + 100}",
            "shift_start_ts": start,
            "shift_end_ts": self.pick(
                [None, start + self.pick(durations), start + self.pick(durations)]
            ),
            "derived_end_ts": start + self.pick(durations),
            "odometer_start": self.pick([None, 100.1, 200.3, 200.3]),
            "odometer_end": self.pick([None, 100.1, 200.3, 300.5]),
        }

    def event(self, index: int) -> dict:
        event_ts = self.pick([self.time(), self.time(), datetime(2024, 3, 10, 2, 30)])
        return self.who() | {
            "event_id": f"E{index}",
            "event_ts": event_ts,
            "status_code": self.pick([None, "on_trip", "BREAK ", *STATUS_CODES]),
            "zone_id": self.pick([None, self.hot(13), self.hot(13)]),
            "received_ts": event_ts
            + timedelta(
                seconds=self.pick([-1, 0, 0, 0.2, 120, 121, 3600, 3600.5, 4_000_000])
            ),
            "source_system": self.pick([None, "tablet", "phone"]),
        }

    def person(self, driver_id: int) -> dict:
        return {
            "driver_id": driver_id,
            "home_garage_id": self.pick([None, 1, 1, 2, 9]),
            "hire_date": self.pick([None, self.day(), date(2025, 1, 1)]),
            "lease_type": self.pick(
                [None, "trial", "lease_daily", "lease_weekly", "owner_operator"]
            ),
            "lease_rate": self.pick([None, 110.0, 700.0]),
            "revenue_share_pct": self.pick([None, 0.0, 0.15]),
        }

    def vehicle(self, vehicle_id: int) -> dict:
        return {
            "vehicle_id": vehicle_id,
            "medallion_number": f"M{vehicle_id}",
            "make": self.pick([None, "Make"]),
            "model": self.pick([None, "Model"]),
            "model_year": self.pick([None, 2019]),
            "fuel_type": self.pick([None, "hybrid", "Hybrid", "petrol"]),
            "garage_id": self.pick([None, 1, 1, 2, 3]),
            "garage_name": self.pick([None, "Yard", "yard"]),
            "bay_capacity": self.pick([None, None, 0, 4]),
            "retired_date": self.pick([None, self.day()]),
        }

    def repair(self, index: int) -> dict:
        return {
            "maintenance_id": f"R{index}",
            "vehicle_id": self.hot(20),
            "started_date": self.day(),
            "down_days": self.pick([None, -2, 0, 1, 2, 29, 30, 31, 400]),
            "cost_usd": self.pick([None, 99.99]),
        }

    def history(self) -> list[tuple[str, str | None]]:
        starts = [
            "2009-01-01",
            *self.random.sample(self.DAYS[2:], self.random.randint(0, 3)),
        ]
        return [
            (start, self.pick([None, None, self.pick(self.DAYS), self.pick(starts)]))
            for start in starts
        ]

    def zone_history(self, zone_id: int) -> list[dict]:
        return [
            make_zone_version(
                zone_id,
                *period,
                borough_name=self.pick(self.BOROUGHS),
                zone_label=self.pick(self.LABELS),
                service_zone=self.pick(self.LABELS),
                is_airport_zone=self.pick([None, True, False]),
                demand_tier=self.pick([None, "high", "low"]),
                source_version=self.random.randint(1, 5),
            )
            for period in self.history()
        ]

    def vendor_history(self, vendor_id: int) -> list[dict]:
        names = (None, "Old Meters", "New Meters")
        return [
            make_zone_version(
                0, *period, vendor_id=vendor_id, vendor_legal_name=self.pick(names)
            )
            for period in self.history()
        ]

    def place(self, index: int) -> dict:
        return {
            "poi_id": f"P{index}",
            "location_id": self.hot(15),
            "poi_category": self.pick(["AIRPORT", "airport", "RAIL", "RAIL ", ""]),
            "demand_weight": self.pick([None, 0, 0, 2, 5]),
        }

    def weather(self, day: str, borough: str) -> dict:
        return {
            "observation_id": f"{day} {borough}",
            "obs_date": date.fromisoformat(day),
            "borough_name": borough,
            "temp_avg_f": self.pick([None, 31.9, 32.0, 80.0, 80.1]),
            "precip_inches": self.pick([None, 0.0, 0.1, 0.11]),
            "snow_inches": self.pick([None, 0.0, 0.5, 0.6]),
        }
