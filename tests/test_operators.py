"""Test operators against Spark windows or Python reference implementations on data with skew and ties."""

from __future__ import annotations

import random
import statistics
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, row_number

from meterhouse.operators import spans, versions
from meterhouse.operators.dedup import upsert
from meterhouse.operators.first_come import find_blocking_spans, resolve_small_clusters
from meterhouse.operators.joins import broadcast_if_small, salted_join
from meterhouse.operators.ordered import MIN_SLICE_ROWS_SETTING, build_ordered_groups
from meterhouse.operators.random_walk import compute_stationary_distribution
from meterhouse.sources.inline import create_inline_table
from meterhouse.sources.raw import RawTables
from meterhouse.sources.scratch import materialize
from tests.compare import assert_same_rows


def at_minute(minutes: float) -> datetime:
    return datetime(2024, 3, 1) + timedelta(minutes=minutes)


@pytest.fixture(scope="module")
def scores(spark):
    rng = random.Random(5)
    teams = ["hot"] * 6 + [None] * 3 + list("abcdefghi")
    values = [None, 0.0, -0.0, 0.0, 1.5, 2.5, -3.0]
    rows = [
        (row_id, rng.choice(teams), rng.choice(values), at_minute(rng.randrange(3)))
        for row_id in range(400)
    ]
    rows.append((400, "alone", 1.0, at_minute(0)))
    return materialize(
        create_inline_table(
            spark, rows, "id bigint, team string, score double, at timestamp_ntz"
        ),
        "scores",
    )


def test_sliced_windows_match_native_windows(scores, tiny_slices):
    groups = build_ordered_groups(scores, ["team"], ["at", "id"])
    assert len(groups.cuts) >= 50
    predicate = col("id") % 5 > 1
    sliced = (
        groups.where(predicate)
        .with_previous("before", "id")
        .with_next("after", "id")
        .with_position("position")
        .with_group_size("size")
        .with_running_sum("sum", "id")
        .with_running_min("least", "score")
        .with_running_max("greatest", "score")
    )
    window = Window.partitionBy("team").orderBy("at", "id")
    expected_df = scores.where(predicate).withColumns(
        {
            "before": lag("id").over(window),
            "after": lead("id").over(window),
            "position": row_number().over(window),
            "size": F.count("*").over(Window.partitionBy("team")),
            "sum": F.sum("id").over(window),
            "least": F.min("score").over(window),
            "greatest": F.max("score").over(window),
        }
    )
    assert_same_rows(sliced.rows, expected_df)


def test_skewed_group_is_split_despite_equal_timestamps(spark):
    df = spark.range(300_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key", "TIMESTAMP_NTZ '2024-01-01' AS at"
    )
    groups = build_ordered_groups(df, ["key"], ["at", "id"])
    max_slice_rows = (
        groups.sliced.groupBy(*groups.slice_keys).count().agg(F.max("count")).first()[0]
    )
    assert max_slice_rows < 20_000


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, scores, tiny_slices, how):
    teams_df = create_inline_table(
        spark,
        [("hot", 1), ("a", 2), ("absent", 3), (None, 4)],
        "team string, league int",
    )
    expected_df = scores.join(teams_df, "team", how)
    assert_same_rows(salted_join(scores, teams_df, ["team"], "id", how), expected_df)


def test_groups_without_skew_are_not_split(spark):
    assert (
        build_ordered_groups(
            spark.range(100_000).selectExpr("id", "id DIV 20 AS key"), ["key"], ["id"]
        ).is_hot
        is None
    )


@pytest.mark.parametrize(
    "lengths", [(1, 2, 5, 40, 300), (7,)], ids=["mixed", "chains that never merge"]
)
@pytest.mark.parametrize("slice_rows", [2, 5000])
def test_find_blocking_spans_matches_sequential_scan(spark, lengths, slice_rows):
    spark = spark.newSession()
    spark.conf.set(MIN_SLICE_ROWS_SETTING, slice_rows)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    rng = random.Random(2)
    starts = [
        (rng.choice([1, 1, 2, rng.randrange(3, 60)]), rng.randrange(400))
        for _ in range(900)
    ]
    rows = [
        (key, at_minute(minute), at_minute(minute + rng.choice(lengths)), f"T{n}")
        for n, (key, minute) in enumerate(starts)
    ]
    expected, last_accepted = {}, {}
    for key, start, end, label in sorted(rows):
        accepted_end, accepted_label = last_accepted.get(key, (start, None))
        expected[label] = accepted_label if start < accepted_end else None
        if start >= accepted_end:
            last_accepted[key] = (end, label)

    df = create_inline_table(
        spark,
        rows,
        "cab bigint, begins timestamp_ntz, ends timestamp_ntz, label string",
    )
    actual = find_blocking_spans(
        materialize(df, "spans"), "cab", "begins", "ends", "label"
    ).collect()
    assert len(actual) == len(rows)
    assert {row.label: row.blocked_by for row in actual} == expected


def test_resolve_small_clusters_skips_clusters_of_three_or_more(spark):
    intervals = {
        "alone": (0, 10),
        "first": (10, 30),
        "second": (20, 40),
        "a": (40, 90),
        "b": (50, 60),
        "c": (70, 80),
    }
    rows = [
        (1, at_minute(start), at_minute(end), label)
        for label, (start, end) in intervals.items()
    ]
    df = create_inline_table(
        spark,
        rows,
        "cab bigint, begins timestamp_ntz, ends timestamp_ntz, label string",
    )
    resolved_df = resolve_small_clusters(df, "cab", "begins", "ends", "label").where(
        "is_settled"
    )
    assert dict(resolved_df.select("label", "blocked_by").collect()) == {
        "alone": None,
        "first": None,
        "second": "first",
    }


def test_containment_join_returns_each_pair_once_for_any_span_length(spark):
    rng = random.Random(3)

    def generate_spans(count: int) -> list[tuple]:
        starts = [(n, rng.randrange(0, 20_000, 120)) for n in range(count)]
        lengths = [
            -4_000_000,
            -20_000,
            -120,
            0,
            120,
            120,
            240,
            960,
            20_000,
            400_000_000,
        ]
        return [
            (
                n,
                rng.choice([1, 1, 2]),
                at_minute(start),
                at_minute(start + rng.choice(lengths)),
            )
            for n, start in starts
        ]

    inner = generate_spans(150)
    outer = generate_spans(60)
    pairs_df = spans.join_contained(
        create_inline_table(
            spark,
            inner,
            "trip int, cab int, pickup timestamp_ntz, dropoff timestamp_ntz",
        ),
        create_inline_table(
            spark,
            outer,
            "shift int, cab int, sign_on timestamp_ntz, sign_off timestamp_ntz",
        ),
        "cab",
        ("pickup", "dropoff"),
        ("sign_on", "sign_off"),
    )
    expected = [
        (a[0], b[0])
        for a in inner
        for b in outer
        if a[1] == b[1] and b[2] <= a[2] and b[3] >= a[3]
    ]
    assert sorted(pairs_df.select("trip", "shift").collect()) == expected


def test_time_bin_join_scales_linearly_with_skew_and_multi_year_spans(spark):
    def count_candidate_pairs(shift_count: int) -> int:
        three_years = 3 * 365 * 24 * 60
        trips = [
            (1, at_minute(60 * n), at_minute(60 * n + 20))
            for n in range(10 * shift_count)
        ]
        trips += [
            (2, at_minute(0), at_minute(three_years)),
            (1, at_minute(three_years), at_minute(0)),
        ]
        shifts = [
            (1, at_minute(600 * n), at_minute(600 * n + 590))
            for n in range(shift_count)
        ]
        trips_df = create_inline_table(
            spark, trips, "cab int, pickup timestamp_ntz, dropoff timestamp_ntz"
        )
        shifts_df = create_inline_table(
            spark,
            [*shifts, trips[-2]],
            "cab int, sign_on timestamp_ntz, sign_off timestamp_ntz",
        )
        span_columns = ("pickup", "dropoff"), ("sign_on", "sign_off")
        return spans.join_on_time_bins(
            trips_df, shifts_df, "cab", *span_columns, timedelta(hours=4)
        ).count()

    small_count = count_candidate_pairs(100)
    large_count = count_candidate_pairs(400)
    assert small_count < 2 * 1000
    assert large_count <= 4 * small_count


def test_session_gap_threshold_is_inclusive(spark):
    rows = [
        (1, at_minute(start), at_minute(end), 1)
        for start, end in [(0, 350), (10, 20), (650, 660), (960.001, 970)]
    ]
    df = create_inline_table(
        spark, rows, "cab int, begins timestamp_ntz, ends timestamp_ntz, trips bigint"
    )
    sessions_df = spans.merge_into_sessions(
        df, ["cab"], "begins", "ends", timedelta(hours=5), ["trips"]
    )
    assert sorted(sessions_df.collect()) == [
        (1, at_minute(0), at_minute(660), 3),
        (1, at_minute(960.001), at_minute(970), 1),
    ]


def test_month_masks_cover_exact_date_range(spark):
    ranges_df = create_inline_table(
        spark,
        [(date(2024, 1, 31), 31), (date(2024, 5, 1), 0)],
        "first date, days bigint",
    )
    days_df = spans.explode_day_masks(
        spans.build_month_masks(ranges_df, "first", "days"), "day"
    )
    assert sorted(row.day for row in days_df.collect()) == [
        date(2024, 1, 31) + timedelta(n) for n in range(31)
    ]


def test_as_of_join_selects_valid_version_with_latest_start(spark):
    history = [
        (1, 2, 20, "outer"),
        (1, 5, 8, "nested"),
        (1, 9, 9, "empty"),
        (1, 22, 25, "after a gap"),
    ]
    master_df = create_inline_table(
        spark,
        [
            (key, date(2024, 1, start), date(2024, 1, end), name)
            for key, start, end, name in history
        ],
        "id int, valid_from_date date, valid_to_date date, name string",
    )
    expected = {
        1: None,
        2: "outer",
        5: "nested",
        8: "outer",
        9: "outer",
        20: None,
        22: "after a gap",
        25: None,
    }
    df = create_inline_table(
        spark, [(1, date(2024, 1, day)) for day in expected], "id int, day date"
    )
    joined = versions.join_as_of(df, master_df, ["id"], "day").orderBy("day").collect()
    assert [(row.day.day, row.name) for row in joined] == list(expected.items())


def test_upsert_keeps_preferred_row_and_earliest_batch(spark):
    existing = [
        ("kept", "a", 1, "x"),
        ("beaten", None, 1, "x"),
        ("tied", "a", 1, "x"),
        ("untouched", "a", 1, "x"),
    ]
    incoming = [
        ("kept", None, 2),
        ("beaten", "z", 2),
        ("tied", "a", 2),
        ("new", None, 2),
    ]
    merged_df = upsert(
        create_inline_table(
            spark, existing, "id string, file string, batch int, note string"
        ),
        create_inline_table(spark, incoming, "id string, file string, batch int"),
        "id",
        ["file"],
        keep_least=["batch"],
    )
    assert set(merged_df.collect()) == {
        existing[0],
        ("beaten", "z", 1, None),
        *existing[2:],
        ("new", None, 2, None),
    }


def test_only_small_files_get_broadcast_hint(spark, small_dir):
    zones_df = RawTables(spark, small_dir)["zone_master"]
    generated_df = spark.range(10**12)
    assert broadcast_if_small(zones_df) is not zones_df
    assert broadcast_if_small(zones_df, limit=100) is zones_df
    assert broadcast_if_small(generated_df) is generated_df


@pytest.mark.parametrize("damping", [0.85, 0.2])
def test_stationary_distribution_matches_numpy_reference(spark, damping):
    edges = [(0, 1, 5), (1, 0, 1), (1, 1, 2), (1, 2, 7), (3, 2, 1)]
    rows = [("day", *edge) for edge in edges] + [("night", 9, 9, 4)]
    edges_df = create_inline_table(
        spark, rows, "graph string, source bigint, target bigint, weight bigint"
    )
    distribution = sorted(
        compute_stationary_distribution(edges_df, ["graph"], damping, 1e-7).collect()
    )

    weights = np.zeros((4, 4))
    for source, target, weight in edges:
        weights[source, target] = weight
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0,
        damping * weights / np.maximum(out_weights, 1) + (1 - damping) / 4,
        1 / 4,
    )
    assert [row.share for row in distribution] == pytest.approx(
        [*np.linalg.matrix_power(transition_matrix, 500)[0], 1], abs=1e-7
    )
    assert [(row.weight_out, row.weight_in) for row in distribution] == [
        (5, 1),
        (10, 7),
        (0, 8),
        (1, 0),
        (4, 4),
    ]
