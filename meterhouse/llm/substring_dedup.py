"""Remove passages that occur more than once in the corpus, found by doubling the window length at each level.

A window of words can only be repeated if both its halves are. All short windows are therefore counted
first, and each later level counts only the windows of twice the length whose halves are both repeated.
The last level uses the target length, with overlapping halves if necessary. Once no candidates remain,
later levels have nothing to shuffle. Longer repeats need no extra levels because they are
covered by windows of the target length.

Early levels shuffle a 32-bit fingerprint per distinct window in a block, since a collision only adds
a candidate. The last level uses a 64-bit fingerprint that is independent of the bucketing hash.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from meterhouse.llm import arrays
from meterhouse.llm.blocks import (
    BLOCK_BYTES,
    LookupResponse,
    Columns,
    LookupRequest,
    partition_into_blocks,
)
from meterhouse.llm.expressions import doc_id, text_or_empty

_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, kept_text string"


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 35,
    initial_length: int = 9,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove all occurrences of every repeated window of ``window`` words.

    A window is repeated if the same word sequence also starts at another position, in the same document
    or another. Words are not normalized. ``initial_length`` and ``block_bytes`` only affect performance.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (half-open
    spans of word positions) and ``kept_text`` (the remaining words, joined by spaces).

    Null text is treated as empty, and no words are removed from texts shorter than the window. Ids are
    only passed through, so they may be null. Duplicate rows count as repeats and have their words removed.
    Other columns are ignored.
    """
    blocks = partition_into_blocks(
        documents.select(doc_id(), text_or_empty()), block_bytes
    )
    previous_length = 0
    for length in doubling_lengths(initial_length, window):
        build_request = partial(
            _build_window_request,
            previous=previous_length,
            length=length,
            window=window,
        )
        request_schema = {"fingerprint": "long" if length == window else "int"}
        blocks = blocks.consult(
            build_request, request_schema, _flag_shared_keys, {"is_shared": "boolean"}
        )
        previous_length = length
    return blocks.finish(partial(_remove_repeated_words, window=window), _RESULT_SCHEMA)


def doubling_lengths(initial_length: int, window: int) -> list[int]:
    """Return the window length for each level, doubling from ``initial_length`` and capped at ``window``."""
    if min(initial_length, window) < 1:
        raise ValueError("windows must hold at least one word")
    lengths = [min(initial_length, window)]
    while lengths[-1] < window:
        lengths.append(min(2 * lengths[-1], window))
    return lengths


def _build_window_request(
    documents: pa.RecordBatch,
    answers: LookupResponse | None,
    previous: int,
    length: int,
    window: int,
) -> LookupRequest:
    """Build a lookup for the block's distinct ``length``-word candidates. The memo is a bitmap of their start positions."""
    words, offsets = arrays.split_words(documents["text"])
    hashes = arrays.hash_words(words)
    word_counts = np.diff(offsets)
    is_candidate = (arrays.count_remaining_items(offsets) >= length) & np.repeat(
        word_counts >= window, word_counts
    )
    if answers is not None:
        is_repeated = _find_repeated_starts(hashes, previous, answers)
        is_candidate &= is_repeated & np.roll(is_repeated, previous - length)
    keys, key_indices, _ = arrays.distinct(
        arrays.hash_windows(hashes, length)[is_candidate]
    )
    if length == window:
        fingerprints = np.zeros(len(keys), np.int64)
        fingerprints[key_indices] = arrays.hash_windows(hashes, length, seed=1)[
            is_candidate
        ].view(np.int64)
    else:
        fingerprints = keys.astype(np.int32)
    return LookupRequest(
        keys, {"fingerprint": fingerprints}, np.packbits(is_candidate).tobytes()
    )


def _flag_shared_keys(questions: Mapping[str, pa.Array]) -> Columns:
    _, key_indices, block_counts = arrays.distinct(questions["fingerprint"].to_numpy())
    return {"is_shared": (block_counts > 1)[key_indices]}


def _find_repeated_starts(
    hashes: np.ndarray, length: int, answers: LookupResponse
) -> np.ndarray:
    """Return a mask of the word positions that start a candidate window repeated in this block or another."""
    is_repeated = np.zeros(len(hashes), bool)
    if answers.memo:
        candidates = np.flatnonzero(
            np.unpackbits(np.frombuffer(answers.memo, np.uint8))
        )
        _, key_indices, occurrences = arrays.distinct(
            arrays.hash_windows(hashes, length)[candidates]
        )
        is_repeated[candidates] = ((occurrences > 1) | answers["is_shared"])[
            key_indices
        ]
    return is_repeated


def _remove_repeated_words(
    documents: pa.RecordBatch, answers: LookupResponse, window: int
) -> pa.Table:
    words, offsets = arrays.split_words(documents["text"])
    cumulative_starts = np.cumsum(
        _find_repeated_starts(arrays.hash_words(words), window, answers)
    )
    is_removed = (
        cumulative_starts
        > np.concatenate([np.zeros(window, np.int64), cumulative_starts])[: len(words)]
    )
    n_words = np.diff(offsets)
    n_removed = arrays.segment_sum(is_removed, offsets)
    remaining_words = arrays.to_lists(
        words.filter(~is_removed), arrays.counts_to_offsets(n_words - n_removed)
    )
    return pa.table(
        {
            "doc_id": documents["doc_id"],
            "n_words": n_words,
            "n_removed": n_removed,
            "removed": _mask_to_spans(is_removed, offsets),
            "kept_text": pc.binary_join(remaining_words, " "),
        }
    )


def _mask_to_spans(mask: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Convert a boolean word mask to a list of half-open spans per document."""
    positions = arrays.local_positions(offsets)
    is_span_start = mask & ((positions == 0) | ~np.roll(mask, 1))
    is_span_end = mask & (np.roll(positions == 0, -1) | ~np.roll(mask, -1))
    spans = pa.StructArray.from_arrays(
        [positions[is_span_start], positions[is_span_end] + 1], ["start", "end"]
    )
    return arrays.to_lists(
        spans, arrays.counts_to_offsets(arrays.segment_sum(is_span_start, offsets))
    )
