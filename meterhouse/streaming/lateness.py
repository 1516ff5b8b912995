"""Streaming metrics for late and out-of-order status events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from meterhouse.functions.clock import day_of
from meterhouse.models.status import skew_seconds
from meterhouse.operators.ordered import build_ordered_groups
from meterhouse.sources.merged_table import keys_of, get_partition_values
from meterhouse.sources.scratch import materialize
from meterhouse.streaming.job import StreamJob

LATE_THRESHOLD_SECONDS = 120

_GROUP_KEYS = ("event_date", "source_system")
_COUNT_COLUMNS = (
    "event_count",
    "late_count",
    "over_two_minutes_count",
    "early_count",
    "out_of_order_count",
)


def compute_lateness_increments(events: DataFrame) -> DataFrame:
    """Compute daily metric increments for events flagged ``is_new``, given all events for their shifts.

    An event is out of order if a later event in the same shift was received before it. This is detected
    with a running minimum of ``received_ts`` in descending event-time order. A new event can also put
    existing events out of order; those are included unless they were already counted.
    """
    is_new = col("is_new")
    received_ts = col("received_ts")
    skew = when(is_new, skew_seconds())
    # Negate the timestamps, since ``build_ordered_groups`` only sorts in ascending order.
    desc_keys = {
        f"_{name}": expr(f"TIMESTAMP_NTZ '1970-01-01' - {name}")
        for name in ("event_ts", "received_ts")
    }
    running_min_df = (
        build_ordered_groups(
            events.withColumns(desc_keys), ["shift_id"], [*desc_keys, "event_id"]
        )
        .with_running_min("first_receipt", received_ts)
        .with_running_min("first_old_receipt", when(~is_new, received_ts))
        .rows
    )
    newly_out_of_order = (col("first_receipt") < received_ts) & (
        is_new | (col("first_old_receipt") == received_ts)
    )
    return running_min_df.groupBy(
        day_of("event_ts").alias("event_date"), "source_system"
    ).agg(
        count(skew).alias("event_count"),
        count_if(skew > 0).alias("late_count"),
        count_if(skew > LATE_THRESHOLD_SECONDS).alias("over_two_minutes_count"),
        count_if(skew < 0).alias("early_count"),
        count_if(newly_out_of_order).alias("out_of_order_count"),
        F.max(skew).alias("max_skew_seconds"),
        F.sum(skew).alias("total_skew_seconds"),
    )


class EventLateness(StreamJob):
    """Counts late, early and out-of-order events per day and device type.

    Each micro-batch is appended to an event log, from which later batches read the history of affected
    shifts. A small index maps each shift to the log partitions that contain its events.
    """

    name = "event_lateness"

    def source(self) -> DataFrame:
        events = self.arrivals("driver_status_event")
        return events.select(
            "shift_id", "event_id", "event_ts", "received_ts", "source_system"
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self.table
        if table.holds(batch_id):
            return
        increments = compute_lateness_increments(
            self._log_and_recall(batch_df, batch_id)
        )
        totals = (
            (
                increments.unionByName(table.read().select(*increments.columns))
                if table.exists
                else increments
            )
            .groupBy(*_GROUP_KEYS)
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in (*_COUNT_COLUMNS, "total_skew_seconds")
                ),
                F.max("max_skew_seconds").alias("max_skew_seconds"),
            )
        )
        avg_skew = col("total_skew_seconds") / col("event_count")
        table.replace(totals.withColumn("avg_skew_seconds", avg_skew), batch=batch_id)

    def _log_and_recall(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Append the batch to the event log and return all events for its shifts, with an ``is_new`` flag."""
        event_log = self.state("events")
        index = self.state("periods")
        period = self.period_of("event_ts")
        shift_keys = keys_of(batch_df, "shift_id")
        existing = index.excerpt(lambda: shift_keys)
        shift_periods = existing.plus(
            batch_df.select("shift_id", period.alias("period"))
        ).distinct()
        existing.replace(shift_periods, shift_periods.columns, batch=batch_id)
        if not event_log.holds(batch_id):
            event_log.append(
                batch_df.withColumn("batch", lit(batch_id)), period, batch_id
            )
        events = event_log.read(
            get_partition_values(shift_periods, col("period")), shift_keys
        )
        return materialize(
            events.withColumn("is_new", col("batch") == batch_id), "events"
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("total_skew_seconds")
