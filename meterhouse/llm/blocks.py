"""Batched lookups of corpus-wide word or window counts for the documents that contain them.

A join would shuffle one row with a document id and a position for every word. Instead, documents
are partitioned into *blocks* of bounded size, and keys are hashed into the same number of *buckets*. A block
sends each bucket one request row listing its distinct keys in that bucket, and receives one response row
listing the results in the same order. Requests and responses contain no ids or positions. Even a hot key
that appears in a third of all documents is sent to its bucket only once per block.

Block assignment depends only on document ids, so a retried task produces the same rows. The
texts are shuffled once: all steps of a query plan reuse the same exchange.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, when, xxhash64

from meterhouse.llm.arrays import counts_to_offsets, to_lists

BLOCK_BYTES = 8 * 1024 * 1024

# Per-row overhead in a task, in addition to the text.
_ROW_BYTES = 32

Columns = Mapping[str, np.ndarray | pa.Array]


@dataclass(frozen=True)
class LookupRequest:
    """The keys that one block needs to look up.

    Attributes:
        hashes: one unsigned 64-bit hash per key, in ascending order. Used for routing to buckets and not sent.
        columns: the values to send, one per key.
        memo: opaque state that is returned with the response, for the block's next step.
    """

    hashes: np.ndarray
    columns: Columns
    memo: bytes = b""


@dataclass(frozen=True)
class LookupResponse:
    """One value per key in each column, in request order, plus the memo unless the request had no keys."""

    columns: Mapping[str, pa.Array]
    memo: bytes

    def __getitem__(self, name: str) -> np.ndarray:
        return self.columns[name].to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class Blocks:
    """Documents partitioned into ``count`` blocks, with the responses from the latest lookup."""

    documents: DataFrame
    count: int
    answers: DataFrame | None = None

    def consult(
        self,
        build_request: Callable[[pa.RecordBatch, LookupResponse | None], LookupRequest],
        request_types: Mapping[str, str],
        lookup: Callable[[Mapping[str, pa.Array]], Columns],
        response_types: Mapping[str, str],
    ) -> Blocks:
        """Call ``build_request`` per block, then ``lookup`` per bucket on the combined requests of all blocks."""
        num_buckets = self.count

        def send_request(
            block: int, documents: pa.RecordBatch, response: LookupResponse | None
        ) -> pa.Table:
            return _route_request(
                build_request(documents, response), block, num_buckets
            )

        def handle_requests(messages: pa.Table) -> pa.Table:
            messages = messages.sort_by("block")
            offsets = counts_to_offsets(
                pc.list_value_length(messages[next(iter(request_types))]).to_numpy()
            )
            values = lookup(
                {
                    name: messages[name].combine_chunks().flatten()
                    for name in request_types
                }
            )
            envelope = {name: messages[name] for name in ("block", "bucket", "memo")}
            return pa.table(
                envelope
                | {name: to_lists(values[name], offsets) for name in response_types}
            )

        requests = self._each_block(send_request, _message_schema(request_types))
        responses = requests.groupBy("bucket").applyInArrow(
            handle_requests, _message_schema(response_types)
        )
        return Blocks(self.documents, num_buckets, responses)

    def finish(
        self, func: Callable[[pa.RecordBatch, LookupResponse], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block's documents and latest response, and return the resulting rows."""
        return self._each_block(
            lambda _, documents, response: func(documents, response), schema
        )

    def _each_block(
        self,
        func: Callable[[int, pa.RecordBatch, LookupResponse | None], pa.Table],
        schema: str,
    ) -> DataFrame:
        def process_block(documents: pa.Table, messages: pa.Table | None) -> pa.Table:
            # Row order after a shuffle is nondeterministic, and every step must see the same order.
            (batch,) = (
                documents.sort_by([("doc_id", "ascending"), ("text", "ascending")])
                .combine_chunks()
                .to_batches()
            )
            return func(
                batch["block"][0].as_py(),
                batch,
                None if messages is None else _parse_response(messages),
            )

        blocks = self.documents.groupBy("block")
        if self.answers is None:
            return blocks.applyInArrow(
                lambda documents: process_block(documents, None), schema
            )
        return blocks.cogroup(self.answers.groupBy("block")).applyInArrow(
            process_block, schema
        )


def partition_into_blocks(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES
) -> Blocks:
    """Hash-partition rows with a ``doc_id`` and non-null ``text`` into blocks of up to about ``block_bytes``."""
    total_bytes = (
        documents.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 0
    )
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # More blocks improve parallelism, until they are so small that their messages are larger than their texts.
    num_blocks = max(
        math.ceil(total_bytes / block_bytes),
        min(num_partitions, total_bytes * 16 // block_bytes),
        1,
    )
    partition_hash = xxhash64("doc_id", when(col("doc_id").isNull(), col("text")))
    return Blocks(
        documents.withColumn(
            "block", pmod(partition_hash, lit(num_blocks)).cast("int")
        ),
        num_blocks,
    )


def _message_schema(types: Mapping[str, str]) -> str:
    array_fields = (
        f"{name} array<{element_type}>" for name, element_type in types.items()
    )
    return ", ".join(["block int", "bucket int", "memo binary", *array_fields])


def _route_request(request: LookupRequest, block: int, num_buckets: int) -> pa.Table:
    """Split a block's request into one message per bucket that its keys map to. Only one carries the memo."""
    shift = np.uint64(32)
    key_buckets = (
        ((request.hashes >> shift) * np.uint64(num_buckets)) >> shift
    ).astype(np.int32)
    starts = np.flatnonzero(np.diff(key_buckets, prepend=-1))
    offsets = np.append(starts, len(key_buckets))
    has_memo = np.arange(len(starts)) == block % max(len(starts), 1)
    envelope = {
        "block": np.full(len(starts), block, np.int32),
        "bucket": key_buckets[starts],
        "memo": pa.array([b"", request.memo]).take(has_memo.astype(np.int8)),
    }
    return pa.table(
        envelope
        | {name: to_lists(values, offsets) for name, values in request.columns.items()}
    )


def _parse_response(messages: pa.Table) -> LookupResponse:
    payload = messages.sort_by("bucket").drop_columns(["block", "bucket", "memo"])
    columns = {
        name: payload[name].combine_chunks().flatten() for name in payload.column_names
    }
    return LookupResponse(columns, pc.max(messages["memo"]).as_py() or b"")
