"""Skew-tolerant window functions over groups that may be too large for one task.

A standard window sorts each group in one task, which becomes a straggler when one shift or vehicle
has a third of the rows, or when there is no partition key. Here a small sample identifies the hot
groups and supplies boundaries that range-partition each into contiguous slices. Windows run per slice.
State needed across a boundary (the adjacent value, the running total) is summarised in one row per
slice and broadcast back. Results never depend on the sample, and without hot groups the plan is a
standard window.
"""

from __future__ import annotations

import operator
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    from_json,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from meterhouse.functions import ColumnOrName
from meterhouse.functions.numbers import add_up
from meterhouse.sources.inline import create_inline_table

SLICE_COLUMN = "_slice"

# Session config key for the minimum average number of rows per slice.
MIN_SLICE_ROWS_SETTING = "spark.meterhouse.minSliceRows"
_MIN_SLICE_ROWS = 5000
# Use several slices per shuffle partition to balance the load across tasks.
_SLICES_PER_PARTITION = 16
# Session config key for the maximum number of slices per table. It bounds the size of the sample and the
# slice summaries regardless of table size. Keep it above the number of shuffle partitions.
MAX_SLICES_SETTING = "spark.meterhouse.maxSlices"
_MAX_SLICES = 65_536
# Sampling several rows per boundary keeps slices close to their mean size.
_SAMPLES_PER_SLICE = 4
# A group is hot if it fills at least this many slices.
_HOT_GROUP_MIN_SLICES = 4

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order``. All operations share one shuffle.

    Attributes:
        sliced: the rows with their slice number, which increases within a group.
        is_hot: predicate matching the groups that were split; None if there are none.
        cuts: the key and order values at which slices begin, as JSON.
    """

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_hot: Column | None = None
    cuts: tuple[str, ...] = ()

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all added columns, excluding the slice number."""
        return self.sliced.drop(SLICE_COLUMN)

    @property
    def slice_keys(self) -> tuple[str, ...]:
        """The columns that identify one slice of one group."""
        return self.keys if self.is_hot is None else (*self.keys, SLICE_COLUMN)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows; subsequent operations see only the matching rows."""
        return replace(self, sliced=self.sliced.where(condition))

    def with_column(self, name: str, value: Column) -> OrderedGroups:
        """Add a column that is computed row by row."""
        return replace(self, sliced=self.sliced.withColumn(name, value))

    def with_previous(self, name: str, value: ColumnOrName) -> OrderedGroups:
        """Add the previous row's ``value``, or null on a group's first row. ``value`` must be non-null."""
        return self._combine(
            name,
            within=lag(value).over(self._within),
            across=lag(max_by(value, struct(*self.order))).over(self._across),
            merge=coalesce,
        )

    def with_next(self, name: str, value: ColumnOrName) -> OrderedGroups:
        """Add the next row's ``value``, or null on a group's last row. ``value`` must be non-null."""
        return self._combine(
            name,
            within=lead(value).over(self._within),
            across=lead(min_by(value, struct(*self.order))).over(self._across),
            merge=coalesce,
        )

    def with_position(self, name: str) -> OrderedGroups:
        """Add the 1-based row number within each group."""
        within = row_number().over(self._within).cast("long")
        return self._combine(
            name, within, F.sum(count("*")).over(self._earlier_slices), add_up
        )

    def with_group_size(self, name: str) -> OrderedGroups:
        """Add the row count of each row's group."""
        within = count("*").over(Window.partitionBy(*self.slice_keys))
        rows_in_other_slices = F.sum(count("*")).over(
            Window.partitionBy(*self.keys)
        ) - count("*")
        return self._combine(name, within, rows_in_other_slices, add_up)

    def with_running_sum(self, name: str, value: ColumnOrName) -> OrderedGroups:
        """Add the running sum of ``value`` through the current row. ``value`` must be non-null."""
        return self._running(name, value, F.sum, add_up)

    def with_running_min(self, name: str, value: ColumnOrName) -> OrderedGroups:
        """Add the running minimum of ``value`` through the current row, ignoring nulls."""
        return self._running(name, value, F.min, least)

    def with_running_max(self, name: str, value: ColumnOrName) -> OrderedGroups:
        """Add the running maximum of ``value`` through the current row, ignoring nulls."""
        return self._running(name, value, F.max, greatest)

    def join_groups(self, lookup: DataFrame, how: str = "inner") -> OrderedGroups:
        """Inner- or left-join a lookup with few rows per group, replicating them to each slice of a hot group."""
        if self.is_hot is not None:
            keys_df = self.sliced.select(*self.keys)
            slice_numbers = sequence(
                _count_preceding_boundaries(self.cuts, keys_df, operator.lt),
                _count_preceding_boundaries(self.cuts, keys_df, operator.le),
            )
            lookup = lookup.withColumn(
                SLICE_COLUMN,
                explode(when(self.is_hot, slice_numbers).otherwise(lit([0]))),
            )
        return replace(
            self, sliced=self.sliced.join(lookup, list(self.slice_keys), how)
        )

    def reordered(self, derived: DataFrame, order: Sequence[str]) -> OrderedGroups:
        """Order rows derived from these with a small fan-out. Resample only if there are hot groups."""
        return build_ordered_groups(
            derived, self.keys, order, row_count=0 if self.is_hot is None else None
        )

    def with_slice_values(self, values: DataFrame) -> OrderedGroups:
        """Left-join a table with at most one row per slice of a hot group.

        The table is about as large as the sample. It is collected to the driver once, so that
        chained operations don't recompute it.
        """
        collected = create_inline_table(
            values.sparkSession, values.collect(), values.schema.toNullable()
        )
        aliases = {name: f"_of{name}" for name in self.slice_keys}
        join_condition = [
            col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
        ]
        joined = self.sliced.join(
            broadcast(collected.withColumnsRenamed(aliases)), join_condition, "left"
        )
        return replace(self, sliced=joined.drop(*aliases.values()))

    @property
    def _within(self) -> WindowSpec:
        return Window.partitionBy(*self.slice_keys).orderBy(*self.order)

    @property
    def _across(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)

    @property
    def _earlier_slices(self) -> WindowSpec:
        return self._across.rowsBetween(Window.unboundedPreceding, -1)

    def _running(
        self, name: str, value: ColumnOrName, aggregate: Callable, merge: Callable
    ) -> OrderedGroups:
        within = aggregate(value).over(
            self._within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return self._combine(
            name, within, aggregate(aggregate(value)).over(self._earlier_slices), merge
        )

    def _combine(
        self, name: str, within: Column, across: Column, merge: Callable
    ) -> OrderedGroups:
        """Merge a window over the slice's rows with a window over the group's slice summaries."""
        if self.is_hot is None:
            return self.with_column(name, within)
        summaries = (
            self.sliced.where(self.is_hot)
            .groupBy(*self.slice_keys)
            .agg(across.alias("_carried"))
        )
        joined = self.with_column(name, within).with_slice_values(summaries).sliced
        return replace(
            self,
            sliced=joined.withColumn(name, merge(name, "_carried")).drop("_carried"),
        )


def build_ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    row_count: int | None = None,
) -> OrderedGroups:
    """Group rows by ``keys`` (empty for a global order) and split hot groups into slices.

    ``order`` must be unique within a group. The input is eagerly counted (unless ``row_count``
    provides an estimate) and sampled, so materialize expensive inputs first.
    """
    keys, order = tuple(keys), tuple(order)
    sort_keys_df = df.select(*keys, *order)
    group_hash = xxhash64(lit(0), *keys)
    boundaries_by_group = _sample_hot_group_boundaries(
        sort_keys_df, group_hash, df.count() if row_count is None else row_count
    )
    if not boundaries_by_group:
        return OrderedGroups(df.withColumn(SLICE_COLUMN, lit(0)), keys, order)

    boundaries = tuple(
        boundary
        for group_boundaries in boundaries_by_group.values()
        for boundary in group_boundaries
    )
    is_hot = group_hash.isin(sorted(boundaries_by_group))
    slice_number = when(
        is_hot, _count_preceding_boundaries(boundaries, sort_keys_df, operator.le)
    ).otherwise(0)
    return OrderedGroups(
        df.withColumn(SLICE_COLUMN, slice_number), keys, order, is_hot, boundaries
    )


def _sample_hot_group_boundaries(
    sort_keys_df: DataFrame, group_hash: Column, row_count: int
) -> dict[int, list[str]]:
    """Map each hot group's hash to its evenly spaced slice boundaries, encoded as JSON."""
    rows_per_slice = _target_rows_per_slice(sort_keys_df, row_count)
    if row_count < _HOT_GROUP_MIN_SLICES * rows_per_slice:
        return {}
    sample = sort_keys_df.sample(min(_SAMPLES_PER_SLICE / rows_per_slice, 1.0), seed=1)
    samples_by_group = defaultdict(list)
    for group_id, row_json, *values in sample.select(
        group_hash, to_json(struct("*"), _JSON_OPTIONS), "*"
    ).collect():
        samples_by_group[group_id].append(
            ([(value is not None, value) for value in values], row_json)
        )
    return {
        group_id: [
            row_json
            for _, row_json in sorted(group_samples)[
                _SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE
            ]
        ]
        for group_id, group_samples in samples_by_group.items()
        if len(group_samples) >= _HOT_GROUP_MIN_SLICES * _SAMPLES_PER_SLICE
    }


def _target_rows_per_slice(df: DataFrame, row_count: int) -> float:
    """Return the target average number of rows per slice."""
    conf = df.sparkSession.conf
    target_slices = (
        int(conf.get("spark.sql.shuffle.partitions")) * _SLICES_PER_PARTITION
    )
    num_slices = min(target_slices, int(conf.get(MAX_SLICES_SETTING, str(_MAX_SLICES))))
    return max(
        row_count / num_slices,
        int(conf.get(MIN_SLICE_ROWS_SETTING, str(_MIN_SLICE_ROWS))),
    )


def _count_preceding_boundaries(
    boundaries: Sequence[str],
    sort_keys_df: DataFrame,
    precedes: Callable[[Column, Column], Column],
) -> Column:
    """Count the boundaries that precede each row, using binary search on the columns of ``sort_keys_df``."""
    key_type = sort_keys_df.schema.toNullable()
    sorted_boundaries = sort_array(
        from_json(lit(f"[{','.join(boundaries)}]"), ArrayType(key_type), _JSON_OPTIONS)
    )

    def binary_search(target: Column) -> Column:
        def advance(offset: Column, step: Column) -> Column:
            return when(
                precedes(get(sorted_boundaries, offset + step - 1), target),
                offset + step,
            ).otherwise(offset)

        return F.aggregate(
            lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))]),
            lit(0),
            advance,
        )

    # Wrap the sort key in an array so that it is evaluated once rather than at every search step.
    return transform(
        array(struct(*sort_keys_df.columns).cast(key_type)), binary_search
    )[0]
