"""Test that builds and loads are resumable and idempotent."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from meterhouse.plans import trip_loads
from meterhouse.plans.build import Model, build_models, run_concurrently
from meterhouse.plans.domain import domain_rebuild
from meterhouse.plans.nightly_models import define_warehouse_models
from meterhouse.plans.restatement import (
    FIRST_PUBLISHED_TABLE,
    finance_window_restatement,
)
from meterhouse.plans.stored_fact import StoredTripFact
from meterhouse.plans.zone_tiers import zone_master_scd2_merge
from meterhouse.quality.rules import ValidationError
from meterhouse.queries.inputs import Inputs
from meterhouse.settings import DEFAULTS
from meterhouse.sources.files import Files
from meterhouse.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, run_reference_sql
from tests.made_up import meter_record, write_rows, write_tables, make_zone_version


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def fail_before_commit(monkeypatch: pytest.MonkeyPatch, table: str) -> None:
    create_text = Files.create_text

    def create_text_or_fail(fs: Files, path: str, text: str) -> None:
        if f"/{table}/_commits/" in path:
            raise OSError("made-up stop")
        create_text(fs, path, text)

    monkeypatch.setattr(Files, "create_text", create_text_or_fail)


def assert_models_match_sql(
    warehouse: Warehouse, source_dir: str, table_names: list[str]
) -> None:
    tables = run_concurrently(
        warehouse.spark, lambda name: warehouse.read(name).toArrow(), table_names
    )
    assert len(table_names) == 33
    for name, actual in zip(table_names, tables):
        expected = run_reference_sql(source_dir, name.partition(".")[2])
        assert_same_rows(actual.select(expected.column_names), expected)


def test_every_model_declares_a_key(spark):
    assert all(model.key for model in define_warehouse_models(spark, DEFAULTS))


def test_model_failing_blocking_check_is_not_published(spark):
    warehouse = Warehouse(spark)
    duplicates_df = spark.range(2).union(spark.range(1))
    model = Model(
        "core", "doubled", lambda _: duplicates_df, key=["id"], vetoes=["unique(id)"]
    )
    with pytest.raises(ValidationError, match="unique"):
        build_models(warehouse, [model])
    assert warehouse.tables() == []


def test_skip_dependants_skips_models_downstream_of_failed_check(spark):
    models = [
        Model(
            "core",
            "doubled",
            lambda _: spark.range(2).union(spark.range(1)),
            key=["id"],
        ),
        Model("core", "sound", lambda _: spark.range(2), key=["id"]),
        Model("agg", "child", lambda ref: ref("doubled")),
        Model("agg", "grandchild", lambda ref: ref("child")),
    ]
    warehouse = Warehouse(spark)
    first_run = build_models(warehouse, models, "run", skip_dependants=True)
    assert [result.status for result in first_run] == [
        "built",
        "built",
        "skipped",
        "skipped",
    ]
    resumed_run = build_models(warehouse, models, "run")
    assert [(result.status, result.row_count) for result in resumed_run] == [
        ("reused", 3),
        ("reused", 2),
        *[("built", 3)] * 2,
    ]
    assert resumed_run[0].outcomes == first_run[0].outcomes


def test_incremental_load_skips_late_trips_until_full_refresh(spark, tmp_path):
    def run_load(records: list[dict], **options) -> list[tuple]:
        source_dir = write_tables(tmp_path / "raw", yellow_tripdata=records)
        fact_df = trip_loads.fct_trip_incremental(
            spark, source_dir, str(tmp_path / "warehouse"), cutoffs=(), **options
        )
        return sorted(fact_df.select("pickup_datetime", "load_run").collect())

    late_ts = datetime(2024, 1, 1)
    watermark = datetime(2024, 2, 1)
    newer_ts = datetime(2024, 3, 1)
    resent_ts = watermark.replace(microsecond=5)
    initial_records = [meter_record(watermark, _source_file="b.parquet")]
    all_records = [*initial_records, *map(meter_record, (late_ts, resent_ts, newer_ts))]
    assert run_load(initial_records) == [(watermark, 1)]
    assert run_load(all_records) == [(resent_ts, 2), (newer_ts, 2)]
    assert run_load(all_records) == [(resent_ts, 2), (newer_ts, 2)]
    assert run_load(all_records, full_refresh=True) == [
        (late_ts, 1),
        (resent_ts, 1),
        (newer_ts, 1),
    ]


def test_load_writes_only_new_trips(spark, tmp_path):
    def make_trips(count: int, minutes: int) -> list[dict]:
        return [
            meter_record(
                datetime(2024, 1, 1) + timedelta(days=180 * n / count), minutes
            )
            for n in range(count)
        ]

    def count_rows_written(records: list[dict], load_fn) -> int:
        inputs = Inputs(spark, write_tables(tmp_path / "raw", yellow_tripdata=records))
        files_before = list_data_files(tmp_path)
        load_fn(
            StoredTripFact(Warehouse(spark, str(tmp_path)).merged("core.fact"), inputs),
            inputs.records(),
        )
        return sum(
            pq.read_metadata(path).num_rows
            for path in list_data_files(tmp_path) - files_before
        )

    history = make_trips(3000, 10)
    assert (
        count_rows_written(history, lambda fact, records: fact.merge(records, 1))
        == 3000
    )
    assert (
        count_rows_written(history[::30], lambda fact, records: fact.merge(records, 2))
        == 0
    )
    assert (
        count_rows_written(
            make_trips(100, 11), lambda fact, records: fact.merge(records, 3)
        )
        == 100
    )
    assert (
        count_rows_written(
            [*history, meter_record("2024-06-30")], StoredTripFact.load_newer
        )
        == 1
    )


def test_weather_backfill_preserves_fact_measures(spark, tmp_path):
    source_dir = write_tables(
        tmp_path / "raw",
        yellow_tripdata=[meter_record("2024-01-05")],
        zone_master=[make_zone_version(1)],
    )
    trip_loads.fct_trip_weather_backfill(spark, source_dir, str(tmp_path))
    row = Warehouse(spark, str(tmp_path)).read("replay.fct_trip_weather").first()
    assert (row.service_type_key, row.fare_amount, row.avg_mph) == ("yellow", 10, 12)
    assert row.pickup_borough == "North"


def test_rebuild_refuses_to_overwrite_its_input(spark, small_dir, tmp_path):
    write_rows(
        tmp_path / "bronze/yellow_tripdata/0.parquet",
        "yellow_tripdata",
        [meter_record("2024-01-05")],
    )
    with pytest.raises(ValueError, match="own input"):
        domain_rebuild(spark, f"{tmp_path}/bronze,{small_dir}", str(tmp_path))
    assert len(list_data_files(tmp_path)) == 1


def test_restatement_is_idempotent(spark, messy_dir, tmp_path):
    first_run, second_run = (
        finance_window_restatement(spark, messy_dir, str(tmp_path)).toArrow()
        for _ in range(2)
    )
    assert set(first_run["change"].to_pylist()) == {"added", "restated", "unchanged"}
    assert_same_rows(second_run, first_run)
    assert (
        Warehouse(spark, str(tmp_path))
        .merged(FIRST_PUBLISHED_TABLE)
        .superseded_folders()
        == []
    )


def test_zone_scd2_merge_is_idempotent(spark, messy_dir, tmp_path):
    first_run, second_run = (
        zone_master_scd2_merge(spark, messy_dir, str(tmp_path)).toArrow()
        for _ in range(2)
    )
    assert set(first_run["change"].to_pylist()) == {"kept", "expired", "added"}
    assert set(second_run["change"].to_pylist()) == {"kept"}
    assert_same_rows(
        second_run.drop_columns("change"), first_run.drop_columns("change")
    )
