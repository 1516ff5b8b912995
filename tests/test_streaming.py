"""Test that streams produce the same tables regardless of batching, arrival order or crashes."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from meterhouse.catalog import STREAMS
from meterhouse.plans.build import run_concurrently
from meterhouse.sources.files import Files
from meterhouse.sources.raw import RawTables
from meterhouse.sources.warehouse import Warehouse
from meterhouse.streaming.lateness import EventLateness
from meterhouse.streaming.status import StatusIntervals
from meterhouse.streaming.trips import ShiftSessions, TripUpsert
from tests.compare import assert_same_rows, run_reference_sql
from tests.made_up import compute_trip_key, meter_record, write_rows, write_tables

STREAMED_TABLES = (
    "yellow_tripdata",
    "green_tripdata",
    "trip_assignment",
    "driver_status_event",
)


@pytest.fixture(scope="module")
def shuffled_inbox(tmp_path_factory, messy_rows) -> str:
    """Write each table in random order as two large files and a small final file that touches few partitions."""
    input_dir = tmp_path_factory.mktemp("inbox")
    for table in STREAMED_TABLES:
        rows = random.Random(4).sample(messy_rows[table], len(messy_rows[table]))
        for i, chunk in enumerate((rows[6::2], rows[7::2], rows[:6])):
            write_rows(input_dir / table / f"{i}.parquet", table, chunk)
    return str(input_dir)


@pytest.fixture(scope="module")
def streamed(spark, messy_dir, shuffled_inbox) -> dict:
    """Return each stream's output after processing the shuffled files, one per micro-batch."""

    def run_stream(stream_cls):
        return stream_cls(
            RawTables(spark, messy_dir), shuffled_inbox, Warehouse(spark), 1, "week"
        ).catch_up()

    return dict(zip(STREAMS, run_concurrently(spark, run_stream, STREAMS.values())))


def test_sessions_match_python_reference(streamed, messy_dir):
    trips = run_reference_sql(messy_dir, "assigned_trips").sort_by(
        [("vehicle_id", "ascending"), ("pickup_datetime", "ascending")]
    )
    sessions = []
    for trip in trips.filter(trips["is_candidate"]).to_pylist():
        current = (
            sessions[-1] if sessions and sessions[-1][0] == trip["vehicle_id"] else None
        )
        if current is None or trip["pickup_datetime"] > current[2] + timedelta(hours=5):
            sessions.append(
                current := [
                    trip["vehicle_id"],
                    trip["pickup_datetime"],
                    trip["dropoff_datetime"],
                    0,
                    None,
                ]
            )
        current[2:4] = max(current[2], trip["dropoff_datetime"]), current[3] + 1
        if trip["trip_distance"] is not None:
            current[4] = (current[4] or 0) + trip["trip_distance"]
    assert sorted(streamed["shift_sessions"].collect()) == [
        (*row[:4], pytest.approx(row[4])) for row in sessions
    ]


def test_lateness_matches_brute_force_reference(streamed, messy_rows):
    events = messy_rows["driver_status_event"]
    groups = {}
    for event in events:
        event_ts, received_ts = event["event_ts"], event["received_ts"]
        delay = (
            received_ts.replace(microsecond=0) - event_ts.replace(microsecond=0)
        ).total_seconds()
        shift_events = (
            other for other in events if other["shift_id"] == event["shift_id"]
        )
        is_out_of_order = any(
            other["event_ts"] > event_ts and other["received_ts"] < received_ts
            for other in shift_events
        )
        metrics = (1, delay > 0, delay > 120, delay < 0, is_out_of_order, delay)
        groups.setdefault((event_ts.date(), event["source_system"]), []).append(metrics)
    expected = {}
    for key, rows in groups.items():
        *metrics, delays = zip(*rows)
        expected[key] = (
            *map(sum, metrics),
            max(delays),
            pytest.approx(sum(delays) / len(delays)),
        )
    assert {
        row[:2]: row[2:] for row in streamed["event_lateness"].collect()
    } == expected


def test_crashes_around_commits_preserve_exactly_once_output(
    spark, messy_dir, shuffled_inbox, streamed, monkeypatch
):
    """Crash each stream's second batch just before its live table commits, then just after the commit on retry."""
    create_text = Files.create_text
    attempts = Counter()

    def create_text_or_fail(fs: Files, path: str, text: str) -> None:
        attempts[path] += "/live/" in path and path.endswith("2.json")
        if attempts[path] != 1:
            create_text(fs, path, text)
        if attempts[path]:
            raise OSError("made-up crash")

    def run_stream(stream_cls):
        stream = stream_cls(
            RawTables(spark, messy_dir),
            shuffled_inbox,
            Warehouse(spark),
            files_per_batch=2,
        )
        for _ in range(2):
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                stream.catch_up()
        return stream.catch_up()

    monkeypatch.setattr(Files, "create_text", create_text_or_fail)
    for name, recovered_df in zip(
        STREAMS, run_concurrently(spark, run_stream, STREAMS.values())
    ):
        assert_same_rows(recovered_df, streamed[name])


def test_late_trip_merges_sessions_across_month_boundary(spark, tmp_path):
    records = [
        meter_record(pickup, 60)
        for pickup in ("2024-01-31 19:00", "2024-02-01 07:00", "2024-02-01 01:00")
    ]
    assignments = [
        {
            "assignment_id": compute_trip_key(record),
            "trip_key": compute_trip_key(record),
            "vehicle_id": 7,
        }
        for record in records
    ]
    raw = RawTables(spark, write_tables(tmp_path / "raw", trip_assignment=assignments))
    stream = ShiftSessions(raw, str(tmp_path), Warehouse(spark))

    write_rows(
        tmp_path / "yellow_tripdata" / "1.parquet", "yellow_tripdata", records[:2]
    )
    assert stream.catch_up().count() == 2
    write_rows(
        tmp_path / "yellow_tripdata" / "2.parquet", "yellow_tripdata", records[1:]
    )
    assert stream.catch_up().collect() == [
        (7, datetime(2024, 1, 31, 19), datetime(2024, 2, 1, 8), 3, 6.0)
    ]


def test_stream_output_has_schema_before_data_arrives(
    spark, empty_dir, tmp_path, messy_rows
):
    (tmp_path / "driver_status_event").mkdir()
    stream = EventLateness(RawTables(spark, empty_dir), str(tmp_path), Warehouse(spark))
    assert stream.catch_up().select("event_count").collect() == []
    write_rows(
        tmp_path / "driver_status_event/1.parquet",
        "driver_status_event",
        messy_rows["driver_status_event"][:1],
    )
    assert stream.catch_up().select("event_count").collect() == [(1,)]


def test_running_stream_processes_files_as_they_arrive(
    spark, empty_dir, tmp_path, messy_rows
):
    input_dir = tmp_path / "driver_status_event"
    input_dir.mkdir()
    stream = EventLateness(RawTables(spark, empty_dir), str(tmp_path), Warehouse(spark))
    query = stream.start(every_seconds=1)
    try:
        for event_count, event in enumerate(messy_rows["driver_status_event"][:2], 1):
            write_rows(tmp_path / "in transit", "driver_status_event", [event])
            (tmp_path / "in transit").rename(input_dir / f"{event_count}.parquet")
            query.processAllAvailable()
            assert stream.result().agg(F.sum("event_count")).first()[0] == event_count
    finally:
        query.stop()


def count_rows_on_disk(directory: Path) -> int:
    return sum(pq.read_metadata(path).num_rows for path in directory.rglob("*.parquet"))


def test_micro_batch_writes_only_changed_trips(spark, empty_dir, tmp_path: Path):
    stream = TripUpsert(
        RawTables(spark, empty_dir),
        str(tmp_path),
        Warehouse(spark, str(tmp_path / "warehouse")),
    )
    initial_records = [
        meter_record(datetime(2024, 1, day), _source_file="b.parquet")
        for day in range(1, 31)
    ]
    write_rows(tmp_path / "green_tripdata" / "1.parquet", "green_tripdata", [])
    write_rows(
        tmp_path / "yellow_tripdata" / "1.parquet", "yellow_tripdata", initial_records
    )
    stream.catch_up()

    correction = meter_record("2024-01-06", _source_file="a.parquet", tip_amount=9.0)
    write_rows(
        tmp_path / "yellow_tripdata" / "2.parquet",
        "yellow_tripdata",
        [*initial_records, correction],
    )
    tips = stream.catch_up().select(F.day("pickup_datetime"), "tip_amount").collect()
    assert sorted(tips) == [(day, 9.0 if day == 6 else 2.0) for day in range(1, 31)]
    assert count_rows_on_disk(tmp_path / "warehouse") == 30 + 2
    with pytest.raises(ValueError, match="partitioned by month"):
        replace(stream, period="day").catch_up()


def test_late_event_rewrites_only_truncated_interval(spark, tmp_path: Path):
    def make_event(minute: int) -> dict:
        return {
            "event_id": f"E{minute}",
            "shift_id": "S",
            "event_ts": datetime(2024, 1, 5, 8, minute),
        }

    shift = {
        "shift_id": "S",
        "shift_start_ts": datetime(2024, 1, 5, 8),
        "shift_end_ts": datetime(2024, 1, 5, 9),
    }
    raw = RawTables(spark, write_tables(tmp_path / "raw", driver_shift=[shift]))
    stream = StatusIntervals(
        raw, str(tmp_path), Warehouse(spark, str(tmp_path / "warehouse"))
    )
    for i, minutes in enumerate((range(0, 60, 10), [25])):
        write_rows(
            tmp_path / "driver_status_event" / f"{i}.parquet",
            "driver_status_event",
            map(make_event, minutes),
        )
        intervals_df = stream.catch_up()
    assert (
        sorted(row.interval_seconds for row in intervals_df.collect())
        == [300] * 2 + [600] * 5
    )
    assert count_rows_on_disk(tmp_path / "warehouse") == 6 + 3
