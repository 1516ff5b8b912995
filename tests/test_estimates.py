"""Test that samples, sketches and ML models stay within their stated error bounds."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest

from meterhouse.plain_sql import statement
from meterhouse.queries import demand, learning, quality, status
from tests.compare import assert_same_rows, run_sql, run_reference_sql
from tests.made_up import meter_record, write_tables


def read_trips_in_window(source_dir: str):
    return run_sql(
        source_dir, statement("trip_details") + " WHERE in_window"
    ).to_pandas()


def test_fare_quantile_rank_error_is_within_half_percent(spark, large_dir):
    group_cols = ["pickup_location_id", "service_type", "daypart_code"]
    trips = read_trips_in_window(large_dir).dropna(subset="total_amount")
    totals_by_group = (
        trips.groupby(group_cols)["total_amount"].apply(np.array).to_dict()
    )
    estimates = demand.approx_fare_quantiles(spark, large_dir).collect()
    assert {row[:3]: row.trip_count for row in estimates} == {
        key: len(totals) for key, totals in totals_by_group.items()
    }
    for row in estimates:
        totals = totals_by_group[row[:3]]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:]):
            assert (totals < estimate).sum() <= (quantile + 0.005) * len(totals) + 1
            assert (totals <= estimate).sum() >= (quantile - 0.005) * len(totals) - 1


@pytest.mark.parametrize("tables", ["medium_dir", "messy_dir"])
def test_approx_distinct_counts_are_within_tolerance(request, spark, tables):
    source = request.getfixturevalue(tables)
    estimates = quality.approx_profile_distincts(spark, source).collect()
    assert len(estimates) == 61
    for row in estimates:
        values = pq.read_table(
            f"{source}/{row.table_name}.parquet", columns=[row.column_name]
        )[0].to_pylist()
        assert (row.row_count, row.null_count) == (len(values), values.count(None))
        assert row.distinct_estimate == pytest.approx(
            len(set(values) - {None}), rel=0.05
        )
        assert row.distinct_estimate <= row.row_count - row.null_count


def test_flow_shares_are_stationary(spark, messy_dir):
    ranks = demand.zone_flow_rank(spark, messy_dir).toArrow().to_pandas()
    group_cols = ["service_type", "daypart_code"]
    for key, trips in (
        read_trips_in_window(messy_dir).query("total_amount > 0").groupby(group_cols)
    ):
        zones = ranks.groupby(group_cols).get_group(key).set_index("location_id")
        assert zones.trips_out[zones.trips_out > 0].to_dict() == Counter(
            trips.pickup_location_id
        )
        assert zones.trips_in[zones.trips_in > 0].to_dict() == Counter(
            trips.dropoff_location_id
        )
        contributions = 0.85 * trips.pickup_location_id.map(
            zones.flow_share / zones.trips_out
        )
        inflow = (
            contributions.groupby(trips.dropoff_location_id)
            .sum()
            .reindex(zones.index, fill_value=0)
        )
        np.testing.assert_allclose(
            zones.flow_share, inflow + (1 - inflow.sum()) / len(zones), atol=1e-10
        )


def test_duration_model_beats_mean_baseline_on_holdout(spark, medium_dir):
    trips = read_trips_in_window(medium_dir).query("0 < trip_distance < 9999")
    is_plausible = trips.trip_seconds.between(30, 21599) & (
        trips.avg_mph.round(6) <= 80
    )
    is_train = trips.pickup_datetime < datetime(2024, 6, 1)
    predictions = learning.learn_trip_duration(spark, medium_dir).toArrow()
    assert_same_rows(learning.learn_trip_duration(spark, medium_dir), predictions)

    holdout, imputed = (
        predictions.to_pandas().query(f"role == '{role}'")
        for role in ("holdout", "repair")
    )
    assert sorted(holdout.trip_key) == sorted(trips.trip_key[is_plausible & ~is_train])
    assert sorted(imputed.trip_key) == sorted(trips.trip_key[~is_plausible])
    baseline_mae = (
        (holdout.trip_seconds - trips.trip_seconds[is_plausible & is_train].mean())
        .abs()
        .mean()
    )
    assert (
        holdout.trip_seconds - holdout.predicted_seconds
    ).abs().mean() < 0.4 * baseline_mae


def test_tip_model_beats_mean_baseline_on_holdout(spark, medium_dir):
    trips = read_trips_in_window(medium_dir).query(
        "total_amount > 0 and fare_amount > 0"
    )
    labeled = trips[trips.payment_type.isin([0, 1])].dropna(subset="tip_amount")
    is_train = labeled.pickup_datetime < datetime(2024, 6, 1)
    predictions = (
        learning.learn_unrecorded_tips(spark, medium_dir).toArrow().to_pandas()
    )

    holdout, cash = (
        predictions.query(f"role == '{role}'") for role in ("holdout", "cash")
    )
    assert sorted(holdout.trip_key) == sorted(labeled.trip_key[~is_train])
    assert sorted(cash.trip_key) == sorted(trips.trip_key[trips.payment_type == 2])
    assert cash.recorded_tip.isna().all()
    baseline_mae = (
        (holdout.recorded_tip - labeled.tip_amount[is_train].mean()).abs().mean()
    )
    assert (
        holdout.recorded_tip - holdout.predicted_tip
    ).abs().mean() < 0.6 * baseline_mae


def test_predicted_tips_scale_with_fare_and_ignore_outliers(spark, tmp_path):
    def make_trip(minutes: int, fare: float, tip: float, payment_type: int = 1) -> dict:
        amounts = {"fare_amount": fare, "tip_amount": tip, "total_amount": fare + tip}
        return meter_record("2024-02-01", minutes, payment_type=payment_type, **amounts)

    # Synthetic trips with a 20% tip, plus two deliberate outliers that simulate faulty meters.
    labeled = [
        *(make_trip(n, 5.0 + n % 60, 1 + n % 60 / 5) for n in range(600)),
        make_trip(1, 20.0, 9e4),
        make_trip(2, 4e5, 0.0),
    ]
    source = write_tables(
        tmp_path,
        yellow_tripdata=[
            *labeled,
            make_trip(5, 200.0, 0.0, 2),
            make_trip(5, 1000.0, 0.0, 2),
        ],
    )
    predictions = sorted(
        row.predicted_tip
        for row in learning.learn_unrecorded_tips(spark, source).collect()
    )
    assert predictions == pytest.approx([40, 200], rel=0.05)


@pytest.mark.parametrize(
    ("tables", "error_limit"), [("large_dir", 0.5), ("small_dir", 1.1)]
)
def test_demand_model_beats_mean_baseline_given_enough_history(
    request, spark, tables, error_limit
):
    source = request.getfixturevalue(tables)
    sql = f"""
        SELECT obs_date, w.borough_name, count(trip_key) AS trips
        FROM weather_daily AS w
        LEFT JOIN ({statement("zoned_trips")}) AS t ON pickup_date = obs_date AND t.borough_name = w.borough_name
        GROUP BY ALL"""
    predictions = learning.learn_weather_demand(spark, source).toArrow().to_pandas()
    daily_demand = run_sql(source, sql).to_pandas().merge(predictions, how="left")
    is_holdout = daily_demand.obs_date.map(lambda day: day.month == 6)
    holdout = daily_demand[is_holdout]
    train_means = daily_demand[~is_holdout].groupby("borough_name").trips.mean()
    assert (
        len(holdout) == len(predictions)
        and (holdout.actual_trips == holdout.trips).all()
    )
    baseline_error = np.linalg.norm(
        holdout.trips - holdout.borough_name.map(train_means)
    )
    assert (
        np.linalg.norm(holdout.trips - holdout.predicted_trips)
        < error_limit * baseline_error
    )


@pytest.mark.parametrize(
    "job",
    [
        learning.learn_trip_duration,
        learning.learn_unrecorded_tips,
        learning.learn_weather_demand,
    ],
)
def test_holdout_trips_do_not_leak_into_training(
    spark, messy_dir, messy_rows, tmp_path, job
):
    # Synthetic trips in the June holdout period with extreme durations and tips.
    outliers = [
        meter_record(datetime(2024, 6, 1, 9, minute), 300, tip_amount=150.0)
        for minute in range(60)
    ]
    modified_dir = write_tables(
        tmp_path,
        **messy_rows | {"yellow_tripdata": messy_rows["yellow_tripdata"] + outliers},
    )
    before, after = (
        {row[:2]: row[-1] for row in job(spark, source).collect()}
        for source in (messy_dir, modified_dir)
    )
    assert before and all(
        math.isfinite(prediction) and prediction >= 0 for prediction in before.values()
    )
    assert {key: after[key] for key in before} == pytest.approx(before, abs=1e-9)


@pytest.mark.parametrize(
    "months", [[6], [5, 6]], ids=["nothing to learn from", "one trip to learn from"]
)
def test_predictions_are_finite_with_little_or_no_training_data(
    spark, tmp_path, months
):
    source = write_tables(
        tmp_path,
        yellow_tripdata=[meter_record(datetime(2024, month, 3)) for month in months],
    )
    assert (
        0
        < learning.learn_trip_duration(spark, source).first().predicted_seconds
        < math.inf
    )
    assert (
        0
        <= learning.learn_unrecorded_tips(spark, source).first().predicted_tip
        < math.inf
    )


def test_zones_are_assigned_to_nearest_centroid(spark, medium_dir):
    counts = (
        read_trips_in_window(medium_dir)
        .groupby(["pickup_location_id", "pickup_hour"])
        .size()
        .unstack(fill_value=0)
    )
    counts = counts[counts.sum(axis=1) >= 25]
    zones = (
        learning.cluster_zone_demand_profiles(spark, medium_dir).toArrow().to_pandas()
    )
    zones = zones.set_index("pickup_location_id").sort_index()
    assert zones.trip_count.to_dict() == counts.sum(axis=1).to_dict()
    assert zones.peak_hour.to_dict() == counts.idxmax(axis=1).to_dict()
    assert list(zones.cluster.unique()) == [1, 2, 3, 4]

    profiles = counts.div(counts.sum(axis=1), axis=0)
    centroids = profiles.groupby(zones.cluster).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert (distances.argmin(axis=1) + 1 == zones.cluster).all()
    np.testing.assert_allclose(zones.centre_distance, distances.min(axis=1), atol=1e-9)


def test_identical_profiles_share_cluster_and_reduce_cluster_count(
    spark, tmp_path, empty_dir
):
    peak_times = {5: "2024-01-02 08:00", 6: "2024-01-02 20:00", 7: "2024-01-03 08:30"}
    records = [
        meter_record(peak_times[zone], minutes, pulocationid=zone)
        for zone in peak_times
        for minutes in range(25)
    ]
    zones = learning.cluster_zone_demand_profiles(
        spark, write_tables(tmp_path, yellow_tripdata=records)
    )
    assert sorted(zones.collect()) == [
        (5, 25, 8, 1, 0.0),
        (6, 25, 20, 2, 0.0),
        (7, 25, 8, 1, 0.0),
    ]
    assert learning.cluster_zone_demand_profiles(spark, empty_dir).isEmpty()
