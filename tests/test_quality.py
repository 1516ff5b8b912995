"""Test data quality rules, assertions and column profiling."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from meterhouse.quality import profile, rules
from meterhouse.queries import fleet, quality
from meterhouse.sources.inline import create_inline_table
from meterhouse.sources.warehouse import Warehouse


def read_column_values(source_dir: str, table: str) -> dict[str, list]:
    return pq.read_table(f"{source_dir}/{table}.parquet").to_pydict()


def test_rules_count_violations(spark):
    df = create_inline_table(
        spark,
        [(1, "a"), (1, "x"), (None, None), (3, "x"), (3, "A")],
        "id int, code string",
    )
    parent_df = create_inline_table(spark, [("a",), (None,)], "known string")
    checks = [
        *rules.primary_key("id"),
        rules.unique("id", "code"),
        rules.accepted_values("code", ["a", "x"]),
        rules.references("code", parent_df, "known"),
        rules.row_count(4),
    ]
    assert [outcome.violations for outcome in rules.evaluate(df, checks)] == [
        2,
        1,
        0,
        1,
        3,
        1,
    ]


def test_only_fatal_rules_raise_validation_error(spark, caplog):
    df = spark.range(-2, 2)
    non_negative_rule = rules.forbid("negative", "id < 0")
    assert (
        rules.validate(
            "numbers",
            df,
            [non_negative_rule.as_report(), rules.forbid("few", "id < 0", allowed=2)],
        )
        is df
    )
    assert "negative: 2 violations" in caplog.text
    with pytest.raises(rules.ValidationError, match="numbers failed negative"):
        rules.validate("numbers", df, [non_negative_rule])


def test_orphan_shifts_are_reported(spark, messy_dir, messy_rows, tmp_path, caplog):
    driver_ids = {row["driver_id"] for row in messy_rows["fleet_driver"]}
    vehicle_ids = {row["vehicle_id"] for row in messy_rows["fleet_vehicle"]}
    expected = {
        row["shift_id"]
        for row in messy_rows["driver_shift"]
        if row["driver_id"] not in driver_ids or row["vehicle_id"] not in vehicle_ids
    }
    fleet.fct_shift(spark, messy_dir, str(tmp_path))
    violations = (
        Warehouse(spark, str(tmp_path)).read("violations.unlisted_shifts").collect()
    )
    assert {row.shift_id for row in violations} == expected
    assert f"has {len(expected)} shifts" in caplog.text


def test_profile_matches_python_reference(spark, messy_dir):
    expected = {}
    for table in ("yellow_tripdata", "green_tripdata", "driver_status_event"):
        for column, values in read_column_values(messy_dir, table).items():
            distinct = set(values) - {None}
            null_count = values.count(None)
            bounds = [min(distinct), max(distinct)]
            bounds = [
                (
                    bound.isoformat(" ", "microseconds")
                    if isinstance(bound, datetime)
                    else bound
                )
                for bound in bounds
            ]
            bounds = (
                [None, None, *bounds]
                if isinstance(bounds[0], str)
                else [*bounds, None, None]
            )
            expected[table, column] = (
                len(values),
                null_count,
                pytest.approx(100 * null_count / len(values)),
                len(distinct),
                *bounds,
            )
    assert {
        row[:2]: row[3:] for row in quality.dq_profile(spark, messy_dir).collect()
    } == expected


def test_profiling_handles_arbitrary_schemas_and_empty_tables(spark):
    df = create_inline_table(
        spark,
        [(True, date(2024, 1, 2), None)],
        "`is it` boolean, `a.day` date, nothing int",
    )
    assert set(profile.profile_table(df).collect()) == {
        ("is it", "boolean", 1, 0, 0.0, 1, None, None, "true", "true"),
        ("a.day", "date", 1, 0, 0.0, 1, None, None, "2024-01-02", "2024-01-02"),
        ("nothing", "int", 1, 1, 100.0, 0, None, None, None, None),
    }
    assert {row[2:] for row in profile.profile_table(df.limit(0)).collect()} == {
        (0, 0, 0.0, 0, None, None, None, None)
    }
    assert [row[1:] for row in profile.profile_table_approx(df).collect()] == [
        (1, 0, 1),
        (1, 0, 1),
        (1, 1, 0),
    ]
    assert profile.get_top_values(df).isEmpty()


def test_top_values_match_python_reference(spark, messy_dir):
    def format_value(value: object) -> str | None:
        if isinstance(value, float):
            value = Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP) + 0
        return None if value is None else str(value)

    expected = set()
    for table in ("yellow_tripdata", "green_tripdata"):
        for column, values in read_column_values(messy_dir, table).items():
            counts = sorted(
                Counter(map(format_value, values)).items(),
                key=lambda item: (-item[1], item[0] is None, item[0]),
            )
            if len(counts) > 1 and not isinstance(values[0], datetime):
                ranked = enumerate(counts[:10], 1)
                expected |= {
                    (table, column, rank, *item, round(100 * item[1] / len(values), 6))
                    for rank, item in ranked
                }
    assert {
        (*row[:-1], round(row[-1], 6))
        for row in quality.dq_top_values(spark, messy_dir).collect()
    } == expected
