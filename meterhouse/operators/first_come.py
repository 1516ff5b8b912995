"""Greedy interval selection: accept each span that starts at or after the end of the last accepted one.

A span that overlaps no earlier span starts a new *cluster*, and clusters are independent. Most
contain one span, which is accepted, or two, where the first blocks the second. Window functions
resolve those. In a larger cluster each decision depends on all previous ones, so only these spans
are sent to Python, where each slice of a group is scanned within one task. A slice only needs its
carry-in: the last span accepted before it. For hot groups this is computed first: each slice maps
every possible entry point to its last accepted span, and these small transition tables are chained.

Functions that run in tasks are nested, so executors don't need this package installed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when
from pyspark.sql.types import StructType

from meterhouse.operators.ordered import (
    SLICE_COLUMN,
    OrderedGroups,
    build_ordered_groups,
)
from meterhouse.sources.scratch import materialize


def find_blocking_spans(
    spans: DataFrame, key: str, start: str, end: str, id_col: str
) -> DataFrame:
    """Return ``key``, ``id_col`` and ``blocked_by``: the ID of the blocking span, or null if accepted.

    Each key's spans are processed in order of start, end and ID. Keys must be non-null, IDs must be
    unique, and every span must end after it starts. The input is read several times.
    """
    clustered = materialize(
        resolve_small_clusters(spans, key, start, end, id_col), "clusters"
    )
    scanned = _scan_for_blockers(
        clustered.where("NOT is_settled").select(key, start, end, id_col),
        key,
        start,
        end,
        id_col,
    )
    return (
        clustered.where("is_settled").select(key, id_col, "blocked_by").union(scanned)
    )


def resolve_small_clusters(
    spans: DataFrame, key: str, start: str, end: str, id_col: str
) -> DataFrame:
    """Flag spans in clusters of one or two as ``is_settled``; ``blocked_by`` is valid only for those."""
    is_first = col("_opens")
    is_last = col("_closes")
    is_settled = when(is_first, is_last | col("_next_closes")).otherwise(
        is_last & col("_previous_opens")
    )
    return (
        build_ordered_groups(
            spans.select(key, start, end, id_col), [key], [start, end, id_col]
        )
        .with_running_max("_reach", end)
        .with_next("_next_start", start)
        .with_previous("_previous", struct("_reach", id_col))
        .with_column(
            "_opens", isnull("_previous") | (col(start) >= col("_previous._reach"))
        )
        .with_column(
            "_closes", isnull("_next_start") | (col("_next_start") >= col("_reach"))
        )
        .with_previous("_previous_opens", "_opens")
        .with_next("_next_closes", "_closes")
        .with_column("blocked_by", when(~is_first, col("_previous")[id_col]))
        .rows.select(
            key, start, end, id_col, is_settled.alias("is_settled"), "blocked_by"
        )
    )


def _scan_for_blockers(
    spans: DataFrame, key: str, start: str, end: str, id_col: str
) -> DataFrame:
    groups = build_ordered_groups(spans, [key], [start, end, id_col])
    if groups.is_hot is None:
        for name, source_col in (("held_until", end), ("holder", id_col)):
            groups = groups.with_column(
                name, lit(None).cast(spans.schema[source_col].dataType)
            )
    else:
        groups = groups.with_slice_values(_get_slice_carry_in(groups))
    slice_keys = groups.slice_keys

    def mark_accepted(
        slice_ids: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        carry_ends: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of accepted rows, given the end time of each slice's carry-in span."""
        num_rows = len(starts)
        slices = np.concatenate([slice_ids, slice_ids, np.arange(len(carry_ends))])
        times, ranks = np.unique(
            np.concatenate([starts, ends, carry_ends]), return_inverse=True
        )
        sort_keys = slices * len(times) + ranks
        # For each row and carry-in, find the next non-overlapping row in its slice, or ``num_rows`` if none.
        successors = np.searchsorted(sort_keys[:num_rows], sort_keys[num_rows:])
        successors[np.append(slice_ids, -1)[successors] != slices[num_rows:]] = num_rows
        jump = np.append(successors[:num_rows], num_rows)
        is_accepted = np.zeros(num_rows + 1, bool)
        is_accepted[successors[num_rows:]] = True
        while (jump < num_rows).any():
            is_accepted[jump[is_accepted]] = True
            jump = jump[jump]
        return is_accepted[:num_rows]

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_slice = last_end = last_id = None
        for batch in filter(len, batches):
            key_arrays = [
                batch[name].to_numpy(zero_copy_only=False) for name in slice_keys
            ]
            is_first = np.append(
                True,
                np.any([values[1:] != values[:-1] for values in key_arrays], axis=0),
            )
            slice_ids = np.cumsum(is_first) - 1
            slice_offsets = np.flatnonzero(is_first)
            starts, ends, carry_ends = (
                batch[name].cast(pa.int64()).fill_null(-(2**63)).to_numpy()
                for name in (start, end, "held_until")
            )
            carry_ends = carry_ends[slice_offsets]
            carry_ids = batch["holder"].take(slice_offsets)
            if [values[0] for values in key_arrays] == last_slice:
                carry_ends[0], carry_ids = last_end, pa.concat_arrays(
                    [last_id, carry_ids[1:]]
                )

            is_accepted = mark_accepted(slice_ids, starts, ends, carry_ends)
            last_accepted = np.maximum.accumulate(
                np.where(is_accepted, np.arange(len(batch)), -1)
            )
            blocker_indices = np.where(
                last_accepted >= slice_offsets[slice_ids],
                last_accepted,
                len(batch) + slice_ids,
            )
            span_ids = pa.concat_arrays([batch[id_col], carry_ids])
            last_slice = [values[-1] for values in key_arrays]
            last_id = span_ids.take(blocker_indices[-1:])
            last_end = np.append(ends, carry_ends)[blocker_indices[-1]]
            blockers = span_ids.take(pa.array(blocker_indices, mask=is_accepted))
            yield batch.select([key, id_col]).append_column("blocked_by", blockers)

    schema = StructType([spans.schema[key], spans.schema[id_col]]).add(
        "blocked_by", spans.schema[id_col].dataType
    )
    sorted_spans = groups.sliced.repartition(*slice_keys).sortWithinPartitions(
        *slice_keys, *groups.order
    )
    return sorted_spans.mapInArrow(scan_partition, schema)


def _get_slice_carry_in(groups: OrderedGroups) -> DataFrame:
    """Return the end and ID of the last span accepted before each slice of a hot group."""
    (key,), (start, end, id_col) = groups.keys, groups.order
    preceding_slices = (
        Window.partitionBy(key)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hot_groups = groups.where(groups.is_hot)
    max_ends = hot_groups.sliced.groupBy(key, SLICE_COLUMN).agg(
        F.max(F.max(end)).over(preceding_slices).alias("reach")
    )
    columns = [key, SLICE_COLUMN, start, end, id_col]
    schema = hot_groups.sliced.select(*columns).schema

    def build_transitions(spans: pa.Table) -> pa.Table:
        """Map each range of carry-in end times, with upper bound ``start``, to the slice's last accepted span."""
        spans = spans.sort_by([(name, "ascending") for name in (start, end, id_col)])
        starts = spans[start].to_numpy()
        exits = np.searchsorted(starts, spans[end].to_numpy())
        exits = np.where(exits < len(exits), exits, np.arange(len(exits)))
        while not np.array_equal(next_exits := exits[exits], exits):
            exits = next_exits
        # ``reach`` is the maximum end in earlier slices, so the first span after it is the last possible entry point.
        last_entry = (
            np.searchsorted(starts, spans["reach"].to_numpy()[0])
            if spans["reach"][0].is_valid
            else 0
        )
        entries = np.unique(starts[: last_entry + 1], return_index=True)[1]
        entries = entries[np.append(np.diff(exits[entries]) != 0, True)]
        return (
            spans.select(columns)
            .take(exits[entries])
            .set_column(2, start, spans[start].take(entries))
        )

    def chain_transitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Apply the transitions in slice order and emit each slice's carry-in span."""
        current_slice = last_accepted = None
        for batch in batches:
            carry_ins = []
            for row in batch.to_pylist():
                if last_accepted and last_accepted[key] != row[key]:
                    last_accepted = None
                if last_accepted and row[SLICE_COLUMN] != current_slice:
                    carry_ins.append({**last_accepted, SLICE_COLUMN: row[SLICE_COLUMN]})
                current_slice = row[SLICE_COLUMN]
                if last_accepted is None or row[start] >= last_accepted[end]:
                    last_accepted = row
            yield pa.RecordBatch.from_pylist(carry_ins, batch.schema)

    return (
        hot_groups.with_slice_values(max_ends)
        .sliced.groupBy(key, SLICE_COLUMN)
        .applyInArrow(build_transitions, schema)
        .repartition(key)
        .sortWithinPartitions(key, SLICE_COLUMN, start)
        .mapInArrow(chain_transitions, schema)
        .select(
            key, SLICE_COLUMN, col(end).alias("held_until"), col(id_col).alias("holder")
        )
    )
