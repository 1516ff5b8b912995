"""Incremental loads for the trip fact table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from meterhouse.functions.clock import timestamp_ntz_literal
from meterhouse.functions.trips import trip_key, trip_month
from meterhouse.models.conform import (
    MERGEABLE_COLUMNS,
    DEDUP_ORDER_COLUMNS,
    TIME_COLUMNS,
    attributed_trips,
    deduplicate_trips,
)
from meterhouse.models.trips import FACT_COLUMN_MAPPING, build_trip_fact
from meterhouse.models.weather import with_weather
from meterhouse.operators.dedup import upsert
from meterhouse.operators.joins import is_broadcastable
from meterhouse.quality import rules
from meterhouse.queries.inputs import Inputs
from meterhouse.settings import DEFAULTS, Settings
from meterhouse.sources.merged_table import MergedTable, keys_of, get_partition_values
from meterhouse.sources.warehouse import repartition_by_day

_INITIAL_WATERMARK = datetime(1900, 1, 1)
_REQUIRED_COLUMNS = ("trip_key", "pickup_datetime", "pickup_date", "pickup_location_id")
_FACT_DEDUP_ORDER = tuple(
    FACT_COLUMN_MAPPING.get(name, name) for name in DEDUP_ORDER_COLUMNS
)
_BATCH_METADATA_COLUMNS = ("first_batch", "kept_batch")


@dataclass(frozen=True)
class StoredTripFact:
    """The trip fact, partitioned by pickup month and maintained by ``load_newer`` or by ``merge``.

    A trip's key determines its month, so a load scans only the affected partitions for existing trips. It
    writes only new or updated trips, in a single commit. An interrupted load is safe to retry.

    Attributes:
        inputs: supplies the assignments and master data.
        columns: the fact columns to store in addition to those that loads require; all if None.
    """

    table: MergedTable
    inputs: Inputs
    settings: Settings = DEFAULTS
    columns: Sequence[str] | None = None

    def load_newer(self, records: DataFrame, full_refresh: bool = False) -> None:
        """Load trips picked up after the watermark (the latest stored pickup), tagged with the run number.

        This is the cheapest strategy, but late trips at or before the watermark are never loaded, and one
        misdated trip can advance the watermark by years. ``full_refresh`` rebuilds the table from scratch.
        """
        table = self.table
        pickup = col("pickup_datetime")
        latest_partition = [] if full_refresh else table.parts[-1:]
        watermark = (
            table.read(latest_partition).agg(F.max(pickup)).first()[0]
            if latest_partition
            else _INITIAL_WATERMARK
        )
        watermark_second = watermark.replace(microsecond=0)
        run_number = 1 if full_refresh else (table.last_batch or 0) + 1

        candidates = records.where(pickup >= timestamp_ntz_literal(watermark_second))
        assignments = self.inputs.assignments(
            keys_of(candidates, trip_key()) if latest_partition else None
        )
        trips = attributed_trips(candidates, assignments).where(
            pickup > timestamp_ntz_literal(watermark)
        )
        trips_to_load = (
            trips if latest_partition else repartition_by_day(trips, "pickup_datetime")
        )
        fact_df = self._fact_rows(trips_to_load).withColumn("load_run", lit(run_number))
        if not latest_partition:
            table.replace(fact_df, trip_month(), run_number)
            return
        # The key determines the pickup second, so only trips in the same second as the watermark can already exist.
        boundary_trips = deduplicate_trips(
            candidates.where(
                pickup < timestamp_ntz_literal(watermark_second + timedelta(seconds=1))
            ),
            TIME_COLUMNS,
        )
        get_boundary_keys = partial(
            keys_of,
            boundary_trips.where(pickup > timestamp_ntz_literal(watermark)),
            "trip_key",
        )
        table.excerpt(get_boundary_keys, latest_partition).replace(
            fact_df, ["trip_key"], trip_month(), run_number
        )

    def merge(self, records: DataFrame, batch_id: int) -> None:
        """Upsert one batch of records by trip key, regardless of pickup time.

        Stored rows retain their deduplication ordering columns, so earlier batches are never
        reread and the table always contains the same trips as a full refresh.
        """
        table = self.table
        get_batch_keys = cache(partial(keys_of, records, trip_key()))
        affected_partitions = (
            get_partition_values(records, trip_month()) if table.exists else None
        )
        # Filtering on a key set too large to broadcast would shuffle more data than it eliminates.
        filter_keys = (
            get_batch_keys()
            if table.exists and is_broadcastable(get_batch_keys())
            else None
        )
        trips = attributed_trips(
            records, self.inputs.assignments(filter_keys), MERGEABLE_COLUMNS
        )
        fact_df = self._fact_rows(trips, *_FACT_DEDUP_ORDER).withColumns(
            dict.fromkeys(_BATCH_METADATA_COLUMNS, lit(batch_id))
        )
        merge_target = table.excerpt(get_batch_keys, affected_partitions)
        if merge_target.stored is not None:
            fact_df = upsert(
                merge_target.stored,
                fact_df,
                "trip_key",
                _FACT_DEDUP_ORDER,
                ["first_batch"],
                incoming_only=True,
            )

        def audit(staged_table: MergedTable) -> None:
            rules.validate(
                table.path,
                staged_table.read(affected_partitions, filter_keys),
                [rules.unique("trip_key")],
            )

        merge_target.replace(
            fact_df, ["trip_key"], trip_month(), batch_id, audit, keep_unmatched=True
        )

    def backfill_weather(self) -> None:
        """Backfill daily weather on every stored row. Nothing is committed if the row count would change."""
        table, existing_df = self.table, self.table.read()

        def audit(staged_table: MergedTable) -> None:
            rules.validate(
                table.path, staged_table.read(), [rules.row_count(existing_df.count())]
            )

        enriched_df = with_weather(
            existing_df, self.inputs["zone_master"], self.inputs["weather_daily"]
        )
        table.replace(enriched_df, trip_month(), table.last_batch, audit)

    def _fact_rows(self, trips: DataFrame, *extra_columns: str) -> DataFrame:
        fact_df = build_trip_fact(
            trips,
            self.inputs["zone_master"],
            self.inputs["vendor_master"],
            self.settings,
        )
        return (
            fact_df
            if self.columns is None
            else fact_df.select(
                *dict.fromkeys([*self.columns, *_REQUIRED_COLUMNS, *extra_columns])
            )
        )
