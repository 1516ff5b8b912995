"""Test that the CLI forwards its options to the jobs."""

from __future__ import annotations

from uuid import uuid4

import pytest

from meterhouse import cli
from meterhouse.catalog import JOBS
from tests.made_up import meter_record, write_rows, write_tables, make_zone_version


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Provide a function that runs a CLI command and returns its output rows."""
    monkeypatch.setattr(cli, "create_session", lambda: spark)

    def run_command(*args: object) -> list:
        output_path = str(tmp_path / uuid4().hex)
        cli.main([*map(str, args), "--output", output_path])
        return spark.read.parquet(output_path).collect()

    return run_command


@pytest.fixture
def source(tmp_path) -> str:
    records = [meter_record("2023-05-05"), meter_record("2024-05-05", pulocationid=9)]
    return write_tables(
        tmp_path / "raw", yellow_tripdata=records, zone_master=[make_zone_version(1)]
    )


def test_list_prints_all_jobs(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_table_published_with_custom_window_is_queryable(run, source, tmp_path):
    warehouse_args = ("--warehouse", tmp_path / "warehouse")
    run(
        "run",
        "mart_daily_zone_revenue",
        "--source",
        source,
        *warehouse_args,
        "--window",
        "2023-01-01",
        "2024-01-01",
    )
    assert run(
        "sql",
        *warehouse_args,
        "SELECT year(trip_date) AS year FROM finance_mart_daily_zone_revenue",
    ) == [(2023,)]
    assert run("row-counts", *warehouse_args) == [
        ("finance.mart_daily_zone_revenue", 1)
    ]


def test_fact_table_full_load_and_weather_backfill(run, source, tmp_path):
    args = (
        "--source",
        source,
        "--warehouse",
        tmp_path / "warehouse",
        "--table",
        "core.trips",
    )
    assert [row.load_run for row in run("load-trips", *args)] == [1, 1]
    backfilled = run("backfill-weather", *args)
    assert {(row.avg_mph, row.pickup_borough) for row in backfilled} == {
        (12, "North"),
        (12, None),
    }


def test_merge_is_idempotent(run, source, tmp_path):
    warehouse_args = ("--warehouse", tmp_path / "warehouse")
    run("merge-trips", "--source", source, *warehouse_args, "--batch", 1)
    merged = run(
        "merge-trips",
        "--source",
        source,
        *warehouse_args,
        "--batch",
        2,
        "--loaded-since",
        "2024-07-01",
    )
    assert [(row.first_batch, row.kept_batch) for row in merged] == [(1, 1)] * 2
    assert run("superseded", *warehouse_args) == []


def test_published_zone_table_reconciles_with_source(run, small_dir, tmp_path):
    args = ("--source", small_dir, "--warehouse", tmp_path / "warehouse")
    run("run", "agg_zone_monthly", *args)
    assert {row.status for row in run("reconcile", *args)} == {"match"}


def test_land_zones_ingests_lookup_csv(run, tmp_path):
    (tmp_path / "taxi_zone_lookup.csv").write_text(
        "LocationID,Borough,Zone,service_zone\n1,North,Dock,Inner\n"
    )
    args = ("--drop", tmp_path, "--warehouse", tmp_path / "warehouse")
    assert run("land-zones", *args, "--load-name", "first") == [
        (1, "North", "Dock", "Inner", False)
    ]


def test_profile_applies_column_filter_and_top_options(run, source):
    table_path = f"{source}/yellow_tripdata.parquet"
    (profile,) = run(
        "profile",
        table_path,
        "--columns",
        "pulocationid",
        "--where",
        "pulocationid > 1",
    )
    assert (profile.column_name, profile.row_count, profile.min_number) == (
        "pulocationid",
        1,
        9,
    )
    assert run("profile", table_path, "--top", 1) == [("pulocationid", 1, "1", 1, 50.0)]


def test_join_evidence_applies_filter(run, source):
    table_paths = (f"{source}/yellow_tripdata.parquet", f"{source}/zone_master.parquet")
    (join_stats,) = run(
        "join-evidence",
        *table_paths,
        "pulocationid",
        "location_id",
        "--where",
        "pulocationid > 1",
    )
    assert (join_stats.left_rows, join_stats.unmatched_pct) == (1, 100)


def test_stream_processes_available_data_and_stops(run, source, tmp_path):
    write_rows(
        tmp_path / "inbox/yellow_tripdata/1.parquet",
        "yellow_tripdata",
        [meter_record("2024-05-05")] * 2,
    )
    write_rows(tmp_path / "inbox/green_tripdata/1.parquet", "green_tripdata", [])
    args = (
        "--source",
        source,
        "--inbox",
        tmp_path / "inbox",
        "--warehouse",
        tmp_path / "warehouse",
    )
    assert [row[2:] for row in run("stream", "daily_zone_revenue", *args)] == [
        ("North", 1, 12.0)
    ]
