"""Test physical plan properties that only matter at scale, where other tests would miss regressions."""

from __future__ import annotations

import re

import pytest

from meterhouse.catalog import JOBS


@pytest.fixture
def plan(spark, small_dir, capsys):
    """Return a function that gets a job's physical plan, with auto-broadcast disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")

    def explain(job_name: str) -> str:
        JOBS[job_name](session, small_dir).explain()
        return capsys.readouterr().out

    return explain


def test_report_date_filter_is_pushed_down_to_both_scans(plan):
    pushed_columns = re.findall(
        r"PushedFilters: \[[^]]*GreaterThanOrEqual\((\w+)",
        plan("mart_zone_daypart_revenue"),
    )
    assert pushed_columns == ["tpep_pickup_datetime", "lpep_pickup_datetime"]


def test_unused_trip_key_is_not_computed(plan):
    assert "md5" not in plan("agg_trip_band_profile")


def test_trip_count_prunes_non_key_columns(plan):
    plan_text = plan("dim_date")
    assert "tip_amount" not in plan_text and "_source_file" not in plan_text


def test_deduplication_and_assignment_join_share_a_shuffle(plan):
    assert plan("int_shift_economics").count("Exchange hashpartitioning(trip_key") == 2


def test_daily_zone_demand_scans_each_fleet_once(plan):
    assert re.findall(r"(\w+)_tripdata\.parquet", plan("agg_trip_zone_daily")) == [
        "yellow",
        "green",
    ]


def test_zone_lookups_use_broadcast_joins(plan):
    assert (
        re.findall(r"\w+Join", plan("agg_borough_od_monthly"))
        == ["BroadcastHashJoin"] * 2
    )


@pytest.mark.parametrize(
    "name",
    [
        "agg_trip_band_profile",
        "agg_trip_zone_daily_dense",
        "interval_containment_join",
        "fare_regime_variance",
        "dq_scd2_overlap",
    ],
)
def test_range_conditions_avoid_cross_joins_and_python_udfs(plan, name):
    assert not re.search("NestedLoop|Cartesian|EvalPython", plan(name))


def test_sequential_ids_avoid_single_partition_exchange(
    spark, medium_dir, tiny_slices, capsys
):
    JOBS["sequential_ids"](spark, medium_dir).explain()
    assert "SinglePartition" not in capsys.readouterr().out
