"""Conform and deduplicate both fleets' meter records into one row per trip.

A *record* is a source row; all records with the same natural key describe one *trip*. Files can
resend trips, sometimes with corrections. Deduplication keeps the record from the first file by name,
breaking ties within a file by the publisher's columns, ascending from left to right.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    isnull,
    lower,
    max_by,
    row_number,
    unhex,
)

from meterhouse.functions.clock import to_epoch_seconds
from meterhouse.functions.numbers import round_two_decimals
from meterhouse.functions.trips import trip_key
from meterhouse.operators.dedup import deduplicate_by_key
from meterhouse.operators.ordered import build_ordered_groups
from meterhouse.operators.stacking import union_all
from meterhouse.sources.raw import TIME_PREFIXES
from meterhouse.sources.schemas import LOAD_METADATA_COLUMNS
from meterhouse.sources.scratch import materialize

TIME_COLUMNS = ("pickup_datetime", "dropoff_datetime")
ZONE_COLUMNS = ("pickup_location_id", "dropoff_location_id")

# Columns common to both fleets.
SHARED_COLUMNS = (
    "service_type",
    "vendor_id",
    *TIME_COLUMNS,
    "passenger_count",
    "trip_distance",
    "rate_code_id",
    "store_and_fwd_flag",
    *ZONE_COLUMNS,
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "total_amount",
)
# Fleet-specific columns, which are null for the other fleet.
FLEET_COLUMNS = {"airport_fee": "double", "ehail_fee": "double", "trip_type": "bigint"}
TRIP_COLUMNS = (*SHARED_COLUMNS, *FLEET_COLUMNS)
SILVER_COLUMNS = (*SHARED_COLUMNS, "_load_id", "_source_file")
# Load metadata lets a stored trip be deduplicated against records that arrive later.
MERGEABLE_COLUMNS = (*TRIP_COLUMNS, *LOAD_METADATA_COLUMNS)

# Sort order for a trip's duplicate records (ascending, nulls last); the first record is kept.
DEDUP_ORDER_COLUMNS = (
    "_source_file",
    *TIME_COLUMNS,
    "passenger_count",
    "trip_distance",
    "rate_code_id",
    "store_and_fwd_flag",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    *FLEET_COLUMNS,
    "_load_id",
    "_loaded_at",
)

_EXACT_KEY_COLUMNS = (*ZONE_COLUMNS, "vendor_id", "service_type")
_ROUNDED_KEY_COLUMNS = ("trip_distance", "total_amount")
# Columns used to derive the trip key.
NATURAL_KEY_COLUMNS = (*_EXACT_KEY_COLUMNS, *TIME_COLUMNS, *_ROUNDED_KEY_COLUMNS)
# These columns match if and only if the trip keys match, and are far cheaper to compute than the hash.
_NORMALIZED_KEY_COLUMNS = (
    "_pickup_datetime",
    "_dropoff_datetime",
    *_EXACT_KEY_COLUMNS,
    "_trip_distance",
    "_total_amount",
)


def conform(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union the fleet feeds under a common schema. Supports streaming DataFrames."""
    return union_all(_conform_fleet(feed, fleet) for fleet, feed in feeds.items())


def _conform_fleet(feed: DataFrame, fleet: str) -> DataFrame:
    column_mapping = {
        "vendorid": "vendor_id",
        f"{TIME_PREFIXES[fleet]}_pickup_datetime": "pickup_datetime",
        f"{TIME_PREFIXES[fleet]}_dropoff_datetime": "dropoff_datetime",
        "ratecodeid": "rate_code_id",
        "pulocationid": "pickup_location_id",
        "dolocationid": "dropoff_location_id",
    }
    source_columns = [name.lower() for name in feed.columns]
    return feed.selectExpr(
        f"'{fleet}' AS service_type",
        *(f"`{name}` AS `{column_mapping.get(name, name)}`" for name in source_columns),
        *(
            f"CAST(NULL AS {dtype}) AS {name}"
            for name, dtype in FLEET_COLUMNS.items()
            if name not in source_columns
        ),
    )


def _with_normalized_key_columns(records: DataFrame) -> DataFrame:
    """Add normalized key columns: timestamps in whole seconds, distance and total to two decimals."""
    epoch_columns = {f"_{name}": to_epoch_seconds(name) for name in TIME_COLUMNS}
    return records.withColumns(
        epoch_columns
        | {f"_{name}": round_two_decimals(name) for name in _ROUNDED_KEY_COLUMNS}
    )


def get_tiebreak_columns(columns: Sequence[str]) -> tuple[str, ...]:
    """Return the prefix of the sort order that can affect ``columns``; the rest need not be read or shuffled."""
    last_index = max(
        (index for index, name in enumerate(DEDUP_ORDER_COLUMNS) if name in columns),
        default=0,
    )
    return DEDUP_ORDER_COLUMNS[: last_index + 1]


def _dedup_sort_order(columns: Sequence[str]) -> list[Column]:
    return [asc_nulls_last(name) for name in get_tiebreak_columns(columns)]


def deduplicate_trips(
    records: DataFrame, columns: Sequence[str] = TRIP_COLUMNS
) -> DataFrame:
    """Return ``trip_key`` and the given columns of each trip's surviving record.

    Fleet-specific columns are carried through the shuffle to avoid a later join. The key is computed
    after the shuffle, and is pruned if nothing downstream uses it.
    """
    return deduplicate_by_key(
        _with_normalized_key_columns(records),
        _NORMALIZED_KEY_COLUMNS,
        _dedup_sort_order(columns),
    ).select(trip_key(), *columns)


def flag_surviving_records(records: DataFrame) -> DataFrame:
    """Return each distinct record with its ``trip_key``, row count (``copies``) and survivor flag (``stands``).

    The result is materialized for reuse. The key is computed on read, only for the rows that need it.
    """
    distinct = materialize(
        records.groupBy(*records.columns).agg(count("*").alias("copies")), "records"
    )
    sort_columns = {
        f"_{prefix}_{name}": expr
        for name in DEDUP_ORDER_COLUMNS
        for prefix, expr in (("no", isnull(name)), ("by", col(name)))
    }
    trip_groups = build_ordered_groups(
        _with_normalized_key_columns(distinct).withColumns(sort_columns),
        _NORMALIZED_KEY_COLUMNS,
        sort_columns,
    )
    if trip_groups.is_hot is None:
        # The extra sort columns double the shuffled row size and are only needed to split hot keys.
        dedup_window = Window.partitionBy(*_NORMALIZED_KEY_COLUMNS).orderBy(
            *_dedup_sort_order(DEDUP_ORDER_COLUMNS)
        )
        ranked = trip_groups.with_column("_place", row_number().over(dedup_window))
    else:
        ranked = trip_groups.with_position("_place")
    flagged = ranked.rows.select(
        *distinct.columns, (col("_place") == 1).alias("stands")
    )
    return materialize(flagged, "verdicts").select(trip_key(), "*")


def deduplicate_by_trip_key(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate on an existing ``trip_key`` column, returning the key and the given columns."""
    return deduplicate_by_key(records, ["trip_key"], _dedup_sort_order(columns)).select(
        "trip_key", *columns
    )


def trip_outlines(records: DataFrame) -> DataFrame:
    """Return each trip's natural key columns and ``record_count``.

    The key covers fleet, vendor, zones, timestamps to the second, and distance and total to two decimals.
    No surviving record is selected, so this is a narrow hash aggregation instead of a sort.
    """
    return (
        _with_normalized_key_columns(records)
        .groupBy(*_NORMALIZED_KEY_COLUMNS)
        .agg(
            *(F.min(name).alias(name) for name in TIME_COLUMNS),
            count("*").alias("record_count"),
        )
        .selectExpr(
            *_EXACT_KEY_COLUMNS,
            *TIME_COLUMNS,
            *(f"_{name} AS {name}" for name in _ROUNDED_KEY_COLUMNS),
            "record_count",
        )
    )


def deduplicate_assignments(assignments: DataFrame) -> DataFrame:
    """Keep the dispatch assignment with the highest ID for each trip.

    Aggregating tells Spark the key is unique, so it can eliminate a left join whose columns are unused.
    """
    latest_values = (
        max_by(name, "assignment_id").alias(name)
        for name in assignments.columns
        if name != "trip_key"
    )
    return assignments.groupBy("trip_key").agg(*latest_values)


def attributed_trips(
    records: DataFrame, assignments: DataFrame, columns: Sequence[str] = TRIP_COLUMNS
) -> DataFrame:
    """Return deduplicated trips with the given columns, left-joined to their latest assignment.

    Deduplicating on ``trip_key`` lets the join reuse the same shuffle. The key is shuffled as 16 bytes;
    assignments whose key is not 32 lowercase hex characters are ignored.
    """
    trips = deduplicate_by_trip_key(
        records.withColumn("trip_key", unhex(trip_key())), columns
    )
    valid_assignments = assignments.where(col("trip_key").rlike(r"\A[0-9a-f]{32}\z"))
    latest_assignments = deduplicate_assignments(
        valid_assignments.withColumn("trip_key", unhex("trip_key"))
    )
    return trips.join(latest_assignments, "trip_key", "left").withColumn(
        "trip_key", lower(F.hex("trip_key"))
    )


def assigned_trips(
    records: DataFrame, assignments: DataFrame, columns: Sequence[str] = TRIP_COLUMNS
) -> DataFrame:
    """Return deduplicated trips with the given columns, inner-joined to their latest assignment."""
    trips = deduplicate_by_trip_key(records.withColumn("trip_key", trip_key()), columns)
    return trips.join(deduplicate_assignments(assignments), "trip_key")
