"""Test which columns write jobs shuffle, which only matters at scale."""

from __future__ import annotations

import re
from dataclasses import replace
from threading import Lock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from meterhouse.catalog import JOBS
from meterhouse.models.conform import flag_surviving_records
from meterhouse.quality import rules
from meterhouse.queries.inputs import Inputs
from meterhouse.sources.inline import create_inline_table
from meterhouse.sources.parquet import CONCURRENT_WRITERS_SETTING
from meterhouse.sources.scratch import materialize
from meterhouse.sources.warehouse import Warehouse
from tests.made_up import (
    compute_trip_key,
    meter_record,
    write_tables,
    make_zone_version,
)


@pytest.fixture
def session(spark) -> SparkSession:
    """Return a session with auto-broadcast disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def shuffles(monkeypatch, capsys) -> list[set[str]]:
    """Capture the input columns of each shuffle in the plan of every Parquet write."""
    shuffle_columns = []
    original_write = DataFrameWriter.parquet
    lock = Lock()

    def explain_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        with lock:
            writer._df.explain("formatted")
            exchange_inputs = re.findall(
                r"\) Exchange\nInput.*", capsys.readouterr().out
            )
        shuffle_columns.extend(
            set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return shuffle_columns


@pytest.fixture
def one_trip(tmp_path) -> str:
    """Write raw tables with one trip and its zone, and return their directory."""
    return write_tables(
        tmp_path / "raw",
        yellow_tripdata=[meter_record("2024-01-05")],
        zone_master=[make_zone_version(1)],
    )


def test_merge_with_many_keys_does_not_shuffle_value_columns(session, shuffles):
    table = Warehouse(session).merged("core.amounts")
    partition_expr = col("id") % 2
    table.replace(session.range(10).selectExpr("id", "1 AS amount"), partition_expr)
    matched = table.excerpt(lambda: session.range(7, 12))
    assert sorted(matched.stored.collect()) == [(7, 1), (8, 1), (9, 1)]
    matched.replace(
        session.range(8, 12).selectExpr("id", "2 AS amount"),
        ["id"],
        partition_expr,
        keep_unmatched=True,
    )
    assert sorted(table.read().collect()) == list(enumerate([1] * 8 + [2] * 4))
    assert shuffles and not any(
        columns & {"amount", "_old", "_new"} for columns in shuffles
    )
    assert session.conf.get(CONCURRENT_WRITERS_SETTING, None) is None


def test_demand_cube_shuffles_measures_without_labels(
    session, shuffles, one_trip, tmp_path
):
    JOBS["agg_trip_zone_daypart_dow"](session, one_trip).write.parquet(
        str(tmp_path / "cube")
    )
    measure_shuffles = [columns for columns in shuffles if "total_amount" in columns]
    assert measure_shuffles and not any(
        "zone_name" in columns for columns in measure_shuffles
    )


def test_unique_rule_avoids_shuffling_distinct_strings_and_tolerates_hash_collisions(
    session, shuffles, monkeypatch
):
    codes_df = create_inline_table(session, [("a",), ("b",), (None,)], "code string")
    unique_rule = rules.unique("code")
    assert (
        materialize(unique_rule.violations(codes_df), "violations").isEmpty()
        and not shuffles
    )
    monkeypatch.setattr(F, "xxhash64", isnull)
    assert rules.evaluate(codes_df, [unique_rule])[0].violations == 0
    assert rules.evaluate(codes_df.union(codes_df), [unique_rule])[0].violations == 3


def test_trip_assignment_requires_exact_key_match(session, tmp_path):
    record = meter_record("2024-01-05")
    key_variants = [
        compute_trip_key(record),
        compute_trip_key(record).upper(),
        f"{compute_trip_key(record)}\n",
        "unknown",
    ]
    assignments = [
        {"assignment_id": str(i), "trip_key": key} for i, key in enumerate(key_variants)
    ]
    inputs = Inputs(
        session,
        write_tables(tmp_path, yellow_tripdata=[record], trip_assignment=assignments),
    )
    assert inputs.attributed_trips().select("trip_key", "assignment_id").collect() == [
        (compute_trip_key(record), "0")
    ]


def test_reconciliation_ranks_records_once_without_shuffling_keys(
    session, shuffles, one_trip
):
    JOBS["finance_trip_reconciliation"](session, one_trip)
    (ranking_columns,) = (columns for columns in shuffles if "copies" in columns)
    assert not ranking_columns & {"trip_key", "_by_tip_amount"}


def test_trip_with_many_corrections_has_one_surviving_record(
    spark, tiny_slices, tmp_path
):
    records = [
        meter_record("2024-01-05", vendorid=None, tip_amount=tip)
        for tip in (None, 0.0, *map(float, range(60)))
    ]
    flagged_rows = flag_surviving_records(
        Inputs(spark, write_tables(tmp_path, yellow_tripdata=records)).records()
    ).collect()
    assert len(flagged_rows) == 61 and [
        (row.tip_amount, row.copies) for row in flagged_rows if row.stands
    ] == [(0, 2)]


def test_late_upsert_matches_existing_rows_without_shuffle(session, shuffles, one_trip):
    assert JOBS["fct_trip_late_upsert"](session, one_trip).count() == 1
    assert shuffles and not any(columns & {"_old", "_new"} for columns in shuffles)


def test_weather_fact_derives_columns_after_all_shuffles(session, shuffles, one_trip):
    assert JOBS["fct_trip_weather_backfill"](session, one_trip).count() == 1
    assert shuffles and not any(
        columns & {"trip_key", "fare_residual"} for columns in shuffles
    )
