"""Pack tokenized documents into fixed-capacity sequences, splitting only documents that exceed the capacity.

The packing plan is computed from the length histogram, which has at most ``capacity`` rows. It maps the
n-th piece of each length to a sequence, so placing a piece only requires its rank among pieces of the
same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    floor,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from meterhouse.llm import arrays
from meterhouse.llm.expressions import doc_id, text_or_empty
from meterhouse.llm.pack_plan import Layout, plan_packing
from meterhouse.llm.subwords import Vocabulary
from meterhouse.operators.ordered import build_ordered_groups
from meterhouse.sources.inline import create_inline_table
from meterhouse.sources.scratch import materialize

_BATCH_BYTES = 6 * 1024 * 1024


def tokenize_and_split(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32 token IDs). A null or empty text yields a single piece containing
    ``end_id``. Each row is processed independently, regardless of its ID. Other columns are ignored.
    """

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            ids, offsets = vocabulary.encoder.encode_texts(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            doc_lengths = np.diff(offsets) + 1
            piece_offsets = arrays.counts_to_offsets(
                (doc_lengths + capacity - 1) // capacity
            )
            doc_indices = arrays.parent_indices(piece_offsets)
            piece_indices = arrays.local_positions(piece_offsets)
            piece_lengths = np.minimum(
                doc_lengths[doc_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": piece_lengths,
                    "ids": arrays.to_binary(
                        ids.astype("<u4", copy=False),
                        arrays.counts_to_offsets(piece_lengths),
                    ),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return documents.select(doc_id(), text_or_empty()).mapInArrow(
        split_into_pieces, schema
    )


def pack_pieces(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and an ``offset`` in that sequence.

    Sequences are numbered from 0 and have no gaps. Pieces of equal length are placed in order of ``doc_id``
    (nulls first) and ``piece``; duplicate rows are placed separately. Existing ``sequence_id`` and ``offset``
    columns are replaced and all others are passed through. Raises ``ValueError`` if any length is not
    between 1 and ``capacity``.
    """
    pieces_df = pieces_df.drop("sequence_id", "offset")
    materialized_df = materialize(pieces_df.select(struct("*").alias("row")), "pieces")
    keyed_df = materialized_df.select("row.length", "row.doc_id", "row.piece", "row")
    histogram = dict(
        keyed_df.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces don't have a length from 1 to {capacity}"
        )

    sort_keys = ["doc_id", "piece", "tie_breaker"]
    length_groups = build_ordered_groups(
        keyed_df.withColumn("tie_breaker", xxhash64("row")),
        ["length"],
        sort_keys,
        sum(histogram.values()),
    )
    relative_position = col("position") - col("first_position")
    return (
        length_groups.with_position("position")
        .rows.join(
            broadcast(
                _build_placement_table(
                    pieces_df.sparkSession, plan_packing(histogram, capacity)
                )
            ),
            "length",
        )
        .where(col("position").between(col("first_position"), col("last_position")))
        .select(
            "row.*",
            (
                col("first_sequence") + floor(relative_position / col("per_sequence"))
            ).alias("sequence_id"),
            (
                col("first_offset")
                + relative_position % col("per_sequence") * col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with the concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed_df.groupBy("sequence_id").agg(
        aggregate(
            sorted_pieces["ids"],
            lit(b""),
            lambda acc, piece_ids: concat(acc, piece_ids),
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def _build_placement_table(spark: SparkSession, layouts: Sequence[Layout]) -> DataFrame:
    """Build a lookup table with the range of one-based piece positions assigned to each layout and length.

    Each layout exhausts a pattern or nearly all pieces of one length, so the capacity bounds the layout count.
    """
    rows = []
    assigned_counts = Counter()
    sequence_id = 0
    for layout in layouts:
        offset = 0
        for length, count in layout.pieces.items():
            rows.append(
                (
                    length,
                    assigned_counts[length] + 1,
                    assigned_counts[length] + count * layout.repeats,
                    count,
                    sequence_id,
                    offset,
                )
            )
            assigned_counts[length] += count * layout.repeats
            offset += count * length
        sequence_id += layout.repeats
    column_names = (
        "length",
        "first_position",
        "last_position",
        "per_sequence",
        "first_sequence",
        "first_offset",
    )
    return create_inline_table(
        spark, rows, ", ".join(f"{name} long" for name in column_names)
    )
