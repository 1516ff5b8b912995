"""Range-partition documents into shards of roughly equal byte size using histogram sort.

Splitters are found without shuffling any text. Each pass counts the exact bytes and rows below a set
of probe keys, and the next pass refines only the splitters that still miss their target. The documents
are then shuffled once. Each shard is split into several ranges in the same way. The exact row offset
of each range is known, so ranges are numbered independently and no task has to hold a whole shard.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    count,
    floor,
    get,
    lit,
    lpad,
    octet_length,
    row_number,
    split,
    struct,
    substring,
    when,
    xxhash64,
)

from meterhouse.llm.expressions import doc_id, let, text_or_empty
from meterhouse.sources.scratch import materialize

# A position is the key followed by the tie-breaker, each encoded as order-preserving hex.
_KEY_DIGITS = 16
# Each pass probes every extension of an unresolved prefix by this many digits.
_DIGITS_PER_PASS = 2
# Sorts after every hexadecimal digit.
_HEX_UPPER_BOUND = "G"


@dataclass(frozen=True, order=True)
class _Splitter:
    """A boundary between positions, with the exact byte and row counts below it."""

    position: str
    bytes_below: int
    rows_below: int


@dataclass(frozen=True)
class _Bin:
    """A histogram bin of rows with the prefix ``lower.position``. ``is_atomic`` means they all share one position."""

    lower: _Splitter
    upper: _Splitter
    has_one_key: bool
    is_atomic: bool


def document_size() -> Column:
    """Return a document's size in a shard: the UTF-8 byte length of its text plus one separator byte."""
    return octet_length(text_or_empty()).cast("long") + 1


def shard_by_bytes(
    documents: DataFrame,
    num_shards: int,
    key: Column | None = None,
    tolerance: float = 0.002,
) -> DataFrame:
    """Assign each document a ``shard`` and a ``slot`` within it, both zero-based and ascending by ``key``.

    ``key`` is an integer column, sorted nulls first. It defaults to a hash of the text, which randomizes
    the corpus order and colocates identical texts. Ties are broken by a hash of the id. Each boundary is
    within ``tolerance`` times the shard byte size of its target, or half the largest document size if
    that is greater. Rows with equal keys share a shard unless this bound requires splitting them.

    Null text is treated as empty. Every row gets its own slot, even with a null or duplicate id,
    but rows with the same key and id always share a shard. Small inputs may leave some shards empty.
    Other columns are passed through, except that existing ``shard`` and ``slot`` columns are replaced.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    key = xxhash64(text_or_empty()) if key is None else key
    position = concat(
        _to_sortable_hex(key), _to_sortable_hex(xxhash64(doc_id()))
    ).alias("position")
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    ranges_per_shard = math.ceil(num_partitions / num_shards)

    sizes = materialize(
        documents.select(position, document_size().alias("size")), "shard-sizes"
    )
    splitters = _find_splitters(
        sizes, num_shards * ranges_per_shard, tolerance / num_shards
    )
    slot_offsets = [
        splitter.rows_below - splitters[index - index % ranges_per_shard].rows_below
        for index, splitter in enumerate(splitters)
    ]

    index_in_range = (
        row_number().over(Window.partitionBy("range").orderBy("position", "doc_id")) - 1
    )
    row = struct(
        *(_quoted_column(name) for name in documents.drop("shard", "slot").columns)
    )
    return (
        documents.select(position, doc_id(), row.alias("row"))
        .withColumn(
            "range",
            _search_floor_index(
                [splitter.position for splitter in splitters], col("position")
            ),
        )
        .repartitionById(len(splitters), "range")
        .select(
            "row.*",
            floor(col("range") / ranges_per_shard).cast("int").alias("shard"),
            (_literal_array(slot_offsets, "long")[col("range")] + index_in_range).alias(
                "slot"
            ),
        )
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to ``path``, which must not exist. Each file holds consecutive slots in order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _find_splitters(
    sizes: DataFrame, num_ranges: int, tolerance: float
) -> list[_Splitter]:
    """Find each range's lower bound, to within ``tolerance`` times the total bytes where the data allows."""
    total_bytes, total_rows, max_size = sizes.agg(
        F.sum("size"), count("*"), F.max("size")
    ).first()
    first_splitter = _Splitter("", 0, 0)
    if not total_rows:
        return [first_splitter] * num_ranges
    max_error = total_bytes * min(tolerance, 0.1 / num_ranges)
    root_bin = _Bin(
        first_splitter,
        _Splitter(_HEX_UPPER_BOUND, total_bytes, total_rows),
        has_one_key=False,
        is_atomic=False,
    )
    splitters = [first_splitter]
    pending = {
        total_bytes * index / num_ranges: root_bin for index in range(1, num_ranges)
    }
    while pending:
        bins = _compute_histogram(sizes, set(pending.values()))
        targets, pending = pending, {}
        for target in targets:
            target_bin = bins[
                bisect_right(
                    bins, target, key=lambda candidate: candidate.upper.bytes_below
                )
            ]
            nearest = min(
                target_bin.lower,
                target_bin.upper,
                key=lambda edge: abs(edge.bytes_below - target),
            )
            error = abs(nearest.bytes_below - target)
            if (
                error <= max_error
                or target_bin.is_atomic
                or (target_bin.has_one_key and error <= max_size / 2)
            ):
                splitters.append(nearest)
            else:
                pending[target] = target_bin
    return sorted(splitters)


def _compute_histogram(sizes: DataFrame, parent_bins: set[_Bin]) -> list[_Bin]:
    """Run one histogram pass that subdivides ``parent_bins`` and return the child bins in order."""
    lower_bounds = {parent.lower.position: parent.lower for parent in parent_bins}
    depth = len(next(iter(lower_bounds)))
    key, tie_breaker = (
        xxhash64(substring("position", start, _KEY_DIGITS))
        for start in (1, _KEY_DIGITS + 1)
    )
    bin_stats = (
        sizes.where(substring("position", 1, depth).isin(*lower_bounds))
        .groupBy(substring("position", 1, depth + _DIGITS_PER_PASS))
        .agg(
            F.sum("size"),
            count("*"),
            F.min(key) == F.max(key),
            F.min(tie_breaker) == F.max(tie_breaker),
        )
    )
    bins = []
    for prefix, num_bytes, num_rows, has_one_key, has_one_tie_breaker in sorted(
        bin_stats.collect()
    ):
        previous_edge = lower_bounds[prefix[:depth]]
        lower = _Splitter(prefix, previous_edge.bytes_below, previous_edge.rows_below)
        upper = _Splitter(
            prefix + _HEX_UPPER_BOUND,
            previous_edge.bytes_below + num_bytes,
            previous_edge.rows_below + num_rows,
        )
        lower_bounds[prefix[:depth]] = upper
        bins.append(
            _Bin(lower, upper, has_one_key, has_one_key and has_one_tie_breaker)
        )
    return bins


def _to_sortable_hex(value: Column) -> Column:
    min_long = lit(-(2**63))
    return lpad(
        F.hex(coalesce(value.cast("long"), min_long).bitwiseXOR(min_long)),
        _KEY_DIGITS,
        "0",
    )


def _search_floor_index(sorted_values: list[str], position: Column) -> Column:
    """Binary search for the index of the last value less than or equal to ``position``."""
    values = _literal_array(sorted_values, "string")
    steps = lit([1 << bit for bit in reversed(range(len(sorted_values).bit_length()))])

    def search(target: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return when(get(values, index + step) <= target, index + step).otherwise(
                index
            )

        return aggregate(steps, lit(0), advance)

    return let(position, search)


def _literal_array(values: list, element_type: str) -> Column:
    """Build a constant array from a single string literal, avoiding one call per element."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")


def _quoted_column(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")
