"""Streaming jobs for driver status events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from meterhouse.functions.clock import hour_start
from meterhouse.models.status import (
    ZONE_STATUSES,
    close_intervals,
    open_intervals,
    sum_status_seconds,
)
from meterhouse.models.zones import with_current_zone
from meterhouse.sources.merged_table import MergedTable, keys_of, get_partition_values
from meterhouse.streaming.job import StreamJob


class _IntervalStream(StreamJob):
    def source(self) -> DataFrame:
        return open_intervals(self.arrivals("driver_status_event"))

    def merge_intervals(
        self, intervals: MergedTable, new_intervals: DataFrame, batch_id: int
    ) -> DataFrame:
        """Merge new events into an intervals table and return all intervals for the affected shifts.

        Intervals are partitioned by shift start time, so a late event always lands in the same
        partition as the interval it truncates, regardless of their timestamps.
        """
        shift_keys = keys_of(new_intervals, "shift_id")
        period = self.period_of("shift_start_ts")
        shifts = self.raw["driver_shift"].join(shift_keys, "shift_id", "semi")
        partitions = get_partition_values(shifts, period) if intervals.exists else None
        if not intervals.holds(batch_id):
            existing = intervals.excerpt(lambda: shift_keys, partitions)
            closed_intervals = close_intervals(existing.plus(new_intervals), shifts)
            closed_intervals = closed_intervals.withColumn(
                "hour_start", hour_start("interval_start_ts")
            )
            existing.replace(closed_intervals, ["interval_id"], period, batch_id)
        return intervals.read(partitions, shift_keys)


class StatusIntervals(_IntervalStream):
    """Maintains status intervals in event-time order, handling late and out-of-order events."""

    name = "status_intervals"

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self.merge_intervals(self.table, batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read().selectExpr(
            "interval_id",
            "shift_id",
            "status_code",
            "zone_natural_key AS zone_id",
            "interval_start_ts",
            "interval_end_ts",
            "interval_seconds",
            "is_terminal_interval",
            "is_negative_interval",
        )


class ZoneOccupancy(_IntervalStream):
    """Aggregates seconds per status and exact distinct vehicle counts by zone and hour.

    A late event can reduce an earlier hour's totals, so every zone and hour with intervals from the
    batch's shifts is recomputed rather than incremented.
    """

    name = "zone_occupancy_hourly"

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        intervals = self.state("intervals")
        period = self.period_of("hour_start")
        group_keys = keys_of(
            self.merge_intervals(intervals, batch_df, batch_id),
            "hour_start",
            "zone_natural_key",
        )
        partitions = get_partition_values(group_keys, period)
        # Other shifts in these hours may have started in any partition, so rely on file statistics for data skipping.
        affected_df = intervals.read(keys=group_keys).where(
            self.is_within(partitions, "hour_start")
        )
        hourly_df = affected_df.groupBy(
            "hour_start", col("zone_natural_key").alias("location_id")
        ).agg(
            count("*").alias("interval_count"),
            count_distinct("vehicle_key").alias("distinct_vehicles"),
            F.sum("interval_seconds").alias("total_seconds"),
            *(
                sum_status_seconds(code).alias(f"{name}_seconds")
                for name, code in ZONE_STATUSES.items()
            ),
        )
        enriched_df = with_current_zone(
            hourly_df, self.raw["zone_master"], zone="location_id"
        )
        existing = self.table.excerpt(
            lambda: group_keys.withColumnRenamed("zone_natural_key", "location_id"),
            partitions,
        )
        existing.replace(enriched_df, ["hour_start", "location_id"], period, batch_id)
