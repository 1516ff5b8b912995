"""Base class for streaming jobs, handling the input directory, checkpoint and output table."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from operator import or_
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, trunc
from pyspark.sql.streaming import StreamingQuery

from meterhouse.functions import ColumnOrName
from meterhouse.functions.clock import DateRange, day_of
from meterhouse.settings import DEFAULTS, Settings
from meterhouse.sources.files import Files
from meterhouse.sources.inline import create_inline_table
from meterhouse.sources.merged_table import MergedTable
from meterhouse.sources.raw import RawTables
from meterhouse.sources.schemas import RAW_SCHEMAS
from meterhouse.sources.scratch import short_lived
from meterhouse.sources.warehouse import Warehouse

# Supported partition granularities and the maximum number of days in each.
PERIOD_DAYS = {"day": 1, "week": 7, "month": 31}


@dataclass(frozen=True)
class StreamJob(ABC):
    """Merges incoming files into the table ``live.<name>``.

    Attributes:
        raw: static tables, re-read for each micro-batch.
        inbox_dir: landing directory for Parquet files, with a subdirectory named after each streamed table.
        warehouse: stores the job's output table, state and checkpoint.
        files_per_batch: maximum number of files per table in one micro-batch; unlimited if None.
        period: partition granularity. Each micro-batch scans the partitions it affects, so use a
            shorter period for frequent, small batches.
    """

    name: ClassVar[str]

    raw: RawTables
    inbox_dir: str
    warehouse: Warehouse
    files_per_batch: int | None = None
    period: str = "month"
    settings: Settings = DEFAULTS

    def __post_init__(self) -> None:
        if self.period not in PERIOD_DAYS:
            raise ValueError(
                f"period must be one of {list(PERIOD_DAYS)}, got {self.period!r}"
            )

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the streaming DataFrame to process."""

    @abstractmethod
    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch. Must be idempotent, since Spark replays a batch interrupted at any point."""

    @property
    def table(self) -> MergedTable:
        """The current snapshot of the job's output table."""
        return self.warehouse.merged(f"live.{self.name}")

    def result(self) -> DataFrame:
        """Read the output table."""
        return self.table.read()

    def start(self, every_seconds: int | None = None) -> StreamingQuery:
        """Start the query from its checkpoint. Without a trigger interval, it processes available files and stops."""
        checkpoint = f"{self.warehouse.root}/_checkpoints/{self.name}"
        self._check_period(f"{checkpoint}.period")
        trigger = (
            {"processingTime": f"{every_seconds} seconds"}
            if every_seconds
            else {"availableNow": True}
        )
        writer = self.source().writeStream.foreachBatch(short_lived()(self.merge))
        return writer.trigger(**trigger).start(checkpointLocation=checkpoint)

    def catch_up(self) -> DataFrame:
        """Process all available files and return the job's output."""
        self.start().awaitTermination()
        if not self.table.exists:
            # No files have arrived yet. Merge an empty batch ahead of batch 0 to initialize the table's schema.
            self.merge(
                create_inline_table(self.raw.spark, [], self.source().schema), -1
            )
        return self.result()

    def arrivals(self, table_name: str) -> DataFrame:
        """Read a raw table's incoming files as a stream."""
        reader = self.raw.spark.readStream.schema(RAW_SCHEMAS[table_name]).option(
            "recursiveFileLookup", True
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        return reader.option("maxFileAge", "36500d").parquet(
            f"{self.inbox_dir}/{table_name}"
        )

    def state(self, state_name: str) -> MergedTable:
        """Return the current snapshot of a state table private to this job."""
        return self.warehouse.merged(f"state.{self.name}_{state_name}")

    def period_of(self, time_col: ColumnOrName) -> Column:
        """Return the partition value for a date or timestamp column."""
        day = day_of(time_col)
        return day if self.period == "day" else trunc(day, self.period)

    def is_within(self, periods: Sequence[str], time_col: str) -> Column:
        """Build a range filter covering ``periods`` that supports predicate pushdown.

        ``periods`` must be sorted. Ranges use the maximum period length, so they may match extra rows.
        """
        max_length = timedelta(days=PERIOD_DAYS[self.period])
        ranges = []
        for start in map(date.fromisoformat, periods):
            range_start = (
                ranges.pop().start if ranges and start <= ranges[-1].end else start
            )
            ranges.append(
                DateRange(range_start, min(start, date.max - max_length) + max_length)
            )
        return reduce(
            or_, (date_range.holds_time(time_col) for date_range in ranges), lit(False)
        )

    def _check_period(self, marker_path: str) -> None:
        """Record the partition granularity on the first run and reject later changes.

        With a different granularity, a micro-batch would miss the existing rows it must merge with.
        """
        fs = Files(self.raw.spark)
        if not fs.exists(marker_path):
            fs.create_text(marker_path, self.period)
        elif (stored_period := fs.read_text(marker_path)) != self.period:
            raise ValueError(
                f"live.{self.name} is partitioned by {stored_period} and can't continue by {self.period}"
            )
