"""Test raw data landing, seeds, warehouse tables and the shared checkpoint directory."""

from __future__ import annotations

import shutil
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

import meterhouse.sources
from meterhouse.functions.clock import DateRange
from meterhouse.plans.landing import land_trips, land_zone_lookup
from meterhouse.quality import rules
from meterhouse.sources import merged_table, seeds
from meterhouse.sources.inline import create_inline_table
from meterhouse.sources.merged_table import MergedTable
from meterhouse.sources.raw import RawTables
from meterhouse.sources.schemas import LOAD_METADATA_COLUMNS
from meterhouse.sources.scratch import materialize, get_checkpoint_dir, short_lived
from meterhouse.sources.warehouse import Warehouse
from tests.compare import assert_same_rows
from tests.made_up import meter_record, write_rows

LOADED_AT = datetime(2024, 7, 2, 3, 14)


def write_delivery(path: Path, fleet: str, records: list[dict]) -> None:
    write_rows(path, f"{fleet}_tripdata", records)
    pq.write_table(pq.read_table(path).drop_columns(LOAD_METADATA_COLUMNS), path)


def test_landing_preserves_source_rows_and_is_idempotent(spark, small_dir, tmp_path):
    input_dir = tmp_path / "drop folder"
    warehouse_dir = str(tmp_path / "warehouse")
    duplicate = meter_record("2024-01-05 10:00", passenger_count=None)
    write_delivery(
        input_dir / "yellow_tripdata_01 +%.parquet", "yellow", [duplicate, duplicate]
    )
    write_delivery(
        input_dir / "yellow_tripdata_02.parquet" / "part-0.parquet",
        "yellow",
        [meter_record("2024-02-05 10:00")],
    )
    write_delivery(
        input_dir / "green_tripdata_01.parquet",
        "green",
        [meter_record("2024-01-06", fleet="green", total_amount=None)],
    )
    write_delivery(input_dir / "something_else.parquet", "yellow", [duplicate])

    land_trips(spark, str(input_dir), "load", LOADED_AT, warehouse_dir)
    summary_df = land_trips(spark, str(input_dir), "load", LOADED_AT, warehouse_dir)
    metrics_df = summary_df.select(
        "source_file", "load_id", "row_count", "null_passenger_rows", "total_amount"
    )
    assert sorted(metrics_df.collect()) == [
        ("green_tripdata_01.parquet", "load_green", 1, 0, None),
        ("yellow_tripdata_01 +%.parquet", "load_yellow", 2, 2, 24.0),
        ("yellow_tripdata_02.parquet", "load_yellow", 1, 0, 12.0),
    ]
    raw = RawTables(spark, f"{warehouse_dir}/bronze,{small_dir}")
    assert_same_rows(
        raw["green_tripdata"].drop(*LOAD_METADATA_COLUMNS),
        pq.read_table(input_dir / "green_tripdata_01.parquet"),
    )
    assert raw["zone_master"].count() > 0


def test_landing_fails_before_writing_if_a_fleet_has_no_files(spark, tmp_path):
    write_delivery(
        tmp_path / "drop" / "yellow_tripdata_01.parquet",
        "yellow",
        [meter_record("2024-01-05")],
    )
    with pytest.raises(FileNotFoundError, match="green_tripdata"):
        land_trips(
            spark,
            str(tmp_path / "drop"),
            "load",
            LOADED_AT,
            str(tmp_path / "warehouse"),
        )
    assert not (tmp_path / "warehouse").exists()


def test_zone_lookup_landing_preserves_csv_edge_case_values(spark, tmp_path):
    lines = [
        "LocationID,Borough,Zone,service_zone",
        '1,N/A,"The ""Loop"", east", padded ',
        '2,,"","two\nlines"',
        '3,Süd,back\\slash,"#three\r\nlines\r"',
        '4,"""",null,"\\"""',
    ]
    (tmp_path / "taxi_zone_lookup.csv").write_bytes("\n".join(lines).encode())
    assert sorted(
        land_zone_lookup(spark, str(tmp_path), "load", LOADED_AT).collect()
    ) == [
        (1, "N/A", 'The "Loop", east', " padded ", True),
        (2, None, "", "two\nlines", None),
        (3, "Süd", "back\\slash", "#three\r\nlines\r", False),
        (4, '"', "null", '\\"', False),
    ]


def test_packaged_bands_match_between_spark_and_python(spark):
    assert seeds.validate_bands(seeds.read_seeds(spark)) == seeds.packaged_bands()


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("5,Again,-9,-1", "twice"),
        ("6,Over,5,15", "overlapping"),
        ("6,Open,-5,", "complete"),
        ("6,Flat,-5,-5", "empty"),
    ],
)
def test_invalid_seeds_are_rejected(spark, tmp_path, line, complaint):
    seed_dir = shutil.copytree(
        Path(meterhouse.sources.__file__).parent / "bands", tmp_path / "seeds"
    )
    (seed_dir / "fare.csv").write_text((seed_dir / "fare.csv").read_text() + line)
    with pytest.raises(ValueError, match=complaint):
        seeds.validate_bands(seeds.read_seeds(spark, str(seed_dir)))


def test_month_partitioned_table_supports_date_range_reads(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    days_df = create_inline_table(
        spark, [(date(2024, month, 20),) for month in (1, 2, 3)], "day date"
    )
    assert_same_rows(warehouse.write("core.days", days_df, monthly_by="day"), days_df)
    late_february = DateRange(date(2024, 2, 10), date(2024, 3, 1))
    assert warehouse.read("core.days", late_february).collect() == [
        (date(2024, 2, 20),)
    ]
    assert warehouse.row_counts().collect() == [("core.days", 3)]


@pytest.mark.parametrize("name", ["", "core", "core.", "core../../elsewhere"])
def test_warehouse_rejects_invalid_table_names_and_path_traversal(
    spark, tmp_path, name
):
    with pytest.raises(ValueError):
        Warehouse(spark, str(tmp_path)).path(name)


@pytest.fixture
def numbers(spark, tmp_path) -> MergedTable:
    """Return a table of IDs 0 to 5, partitioned by parity."""
    table = MergedTable(spark, str(tmp_path / "numbers"))
    table.replace_parts(spark.range(6), col("id") % 2, [], batch=0)
    return table


def ids(table: MergedTable) -> list[int]:
    return sorted(
        row.id for row in MergedTable(table.spark, table.path).read().collect()
    )


def test_commit_replaces_only_specified_partitions(numbers):
    odd_files = set(numbers.read(["1"]).inputFiles())
    snapshot_df = numbers.read()
    numbers.replace_parts(
        numbers.read(["0"]).selectExpr("id + 10 AS id"), col("id") % 2, ["0"], batch=1
    )
    assert ids(numbers) == [1, 3, 5, 10, 12, 14]
    assert sorted(row.id for row in snapshot_df.collect()) == [0, 1, 2, 3, 4, 5]
    assert set(numbers.read(["1"]).inputFiles()) == odd_files
    assert [Path(folder).name for folder in numbers.superseded_folders()] == ["part=0"]
    assert numbers.holds(1) and not numbers.holds(2)
    with pytest.raises(RuntimeError, match="checkpoint"):
        numbers.holds(0)


def test_failed_partition_overwrite_leaves_table_unchanged(spark, numbers):
    def fail_audit(staged_table):
        raise RuntimeError(f"{staged_table.read().count()} rows")

    with pytest.raises(RuntimeError, match="2 rows"):
        numbers.replace_parts(
            spark.range(2), col("id") % 2, numbers.parts, audit=fail_audit
        )
    with pytest.raises(ValueError, match="aren't being replaced"):
        numbers.replace_parts(spark.range(2), col("id") % 2, ["0"])
    assert ids(numbers) == [0, 1, 2, 3, 4, 5]


def test_updates_supersede_rows_and_are_compacted_at_folder_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(merged_table, "MAX_FOLDERS_PER_PART", 4)
    table = MergedTable(spark, str(tmp_path / "names"))
    keys_df = spark.range(1, 4)
    table.replace(
        create_inline_table(
            spark, [(0, "untouched"), (1, "a"), (2, "b")], "id long, name string"
        )
    )
    initial_version = table.version
    for updated_rows in (
        [(1, None), (3, "c")],
        [(1, "a"), (2, "b"), (3, "c")],
        [(2, "b")],
    ):
        table.excerpt(lambda: keys_df).replace(
            create_inline_table(spark, updated_rows, "id long, name string"), ["id"]
        )
        assert sorted(MergedTable(spark, table.path).read().collect()) == [
            (0, "untouched"),
            *updated_rows,
        ]
        assert set(updated_rows) <= set(table.written_since(initial_version).collect())
    assert len(table.superseded_folders()) == 3
    table.replace(table.read())
    assert table.written_since(initial_version) is None


def test_failed_write_or_check_leaves_previous_version_readable(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.write("core.numbers", spark.range(3))
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.write(
            "core.numbers",
            spark.range(9).where("id < 8 OR raise_error('made-up failure')"),
        )
    with pytest.raises(rules.ValidationError, match="unique"):
        warehouse.write(
            "core.numbers",
            spark.range(9).selectExpr("id % 2 AS id"),
            checks=[rules.unique("id")],
        )
    assert sorted(warehouse.read("core.numbers").collect()) == [(0,), (1,), (2,)]


def test_single_day_read_can_skip_most_row_groups(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 64)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(3100).selectExpr(
        "id", "date_add(DATE '2024-03-01', int(id % 31)) AS day"
    )
    Warehouse(session, str(tmp_path)).write("core.days", df, monthly_by="day")
    day_stats = [
        pq.read_metadata(path).row_group(0).column(1).statistics
        for path in tmp_path.rglob("*.parquet")
    ]
    assert (
        sum(stats.min <= date(2024, 3, 15) <= stats.max for stats in day_stats)
        < len(day_stats) / 4
    )


def test_short_lived_results_are_deleted_on_context_exit(spark):
    retained_df = materialize(spark.range(3), "numbers")
    with short_lived():
        temp_file, *_ = materialize(spark.range(3), "numbers").inputFiles()
    assert not Path(temp_file.removeprefix("file:")).exists()
    assert retained_df.count() == 3


def test_commit_from_stale_writer_is_rejected(spark, numbers):
    MergedTable(spark, numbers.path).replace(spark.range(1))
    with pytest.raises(FileExistsError):
        numbers.replace(spark.range(2))
    assert ids(numbers) == [0]


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in path
        for path in materialize(spark.range(3), "numbers").inputFiles()
    )


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
