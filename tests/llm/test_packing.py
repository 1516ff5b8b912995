"""Packing preserves the tokenizer's ids, leaves no gaps and uses a near-minimal number of sequences."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from meterhouse.llm.pack_plan import (
    enumerate_patterns,
    nonnegative_least_squares,
    plan_packing,
)
from meterhouse.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from meterhouse.llm.subwords import DEFAULT_FILE, Encoder, Vocabulary
from meterhouse.sources.inline import create_inline_table
from tests.llm.made_up import EDGE_CASE_TEXTS, TextGenerator, make_documents


def tokenizer_file(name: str = DEFAULT_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", [DEFAULT_FILE, "byte_bpe_50k.json"])
def test_token_ids_match_tokenizers_library(name):
    rng = random.Random(0)
    characters = list(map(chr, range(0x400)))
    texts = [
        *(f"A{char}b {char} {char}{char}'s 1{char}" for char in characters),
        *(
            "".join(rng.choices([*characters, *"  ''stdlm.,09" * 60], k=40))
            for _ in range(2000)
        ),
        "It's <|endoftext|>, <|ENDOFTEXT|> and a<|startoftext|>b; we'll've 3.14",
        *(text or "" for text in EDGE_CASE_TEXTS),
    ]
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    vocabulary = Vocabulary.load(tokenizer_file(name))
    assert vocabulary.is_wordwise == (name == DEFAULT_FILE)
    ids, offsets = Encoder(vocabulary).encode_texts(pa.array(texts))
    for text, token_ids in zip(texts, np.split(ids, offsets[1:-1]), strict=True):
        assert (
            token_ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        ), text


def test_sequences_unpack_to_original_document_tokens(spark, tiny_slices):
    generator, capacity = TextGenerator(), 64
    texts = [
        *(generator.text(count % 25) for count in range(150)),
        *["same text"] * 100,
        "a " * 63,
        "a " * 64,
        *EDGE_CASE_TEXTS,
    ]
    packed = pack_pieces(
        tokenize_and_split(
            make_documents(spark, texts), Vocabulary.load(), capacity, end_id=1
        ),
        capacity,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) == capacity

    unpacked = defaultdict(list)
    for row in packed.orderBy("doc_id", "piece").collect():
        assert row.start == row.piece * capacity == len(unpacked[row.doc_id])
        unpacked[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]
    assert list(unpacked.values()) == expected
    assert sum(map(len, sequences.values())) == sum(map(len, expected))
    assert len(sequences) <= 1.02 * math.ceil(sum(map(len, expected)) / capacity)


def test_duplicate_pieces_get_distinct_positions_and_preserve_extra_columns(spark):
    rows = [(None, 0, 5, "old", "mine")] * 4
    schema = "doc_id long, piece int, length long, offset string, position string"
    packed = pack_pieces(create_inline_table(spark, rows, schema), 10).collect()
    assert sorted(row[3:] for row in packed) == [
        ("mine", 0, 0),
        ("mine", 0, 5),
        ("mine", 1, 0),
        ("mine", 1, 5),
    ]


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError, match="length from 1 to 10"):
        pack_pieces(
            create_inline_table(
                spark, [(1, 0, length)], "doc_id long, piece int, length long"
            ),
            10,
        )


@pytest.mark.parametrize("copies", [1, 10**9])
@pytest.mark.parametrize("typical_length", [30, 700, 1200])
def test_plan_covers_histogram_with_near_minimal_sequence_count(typical_length, copies):
    lengths = (
        np.random.default_rng(0)
        .lognormal(math.log(typical_length), 1, 20_000)
        .clip(1, 4096)
        .astype(int)
    )
    histogram = {
        length: count * copies for length, count in Counter(lengths.tolist()).items()
    }
    packed_counts, n_sequences = Counter(), 0
    for layout in plan_packing(histogram, 4096):
        assert sum(length * count for length, count in layout.pieces.items()) <= 4096
        packed_counts.update(
            {length: count * layout.repeats for length, count in layout.pieces.items()}
        )
        n_sequences += layout.repeats
    assert packed_counts == histogram
    assert n_sequences <= 1.002 * math.ceil(int(lengths.sum()) * copies / 4096)


def test_pattern_packing_outperforms_greedy_longest_first():
    """Greedy longest-first packing pairs lengths 51 and 27 and needs 1,100 sequences."""
    layouts = plan_packing({51: 600, 27: 600, 26: 600, 23: 1200}, 100, classes=100)
    assert sum(layout.repeats for layout in layouts) == 900
    approximate_layouts = plan_packing(
        {2110: 600, 1150: 600, 1215: 600, 829: 1200}, 4096
    )
    assert sum(layout.repeats for layout in approximate_layouts) <= 901


def test_enumerates_all_integer_partitions_within_part_limit():
    assert list(enumerate_patterns(6, [6, 4, 3, 2, 1], 3)) == [
        (6,),
        (4, 2),
        (4, 1, 1),
        (3, 3),
        (3, 2, 1),
        (2, 2, 2),
    ]


def test_nonnegative_least_squares_satisfies_kkt_conditions():
    rng = np.random.default_rng(0)
    for n_columns in (5, 20, 200):
        matrix = rng.random((20, n_columns))
        target = rng.normal(1, 1, 20)
        solution = nonnegative_least_squares(matrix, target)
        gradient = matrix.T @ (target - matrix @ solution)
        assert solution.min() >= 0
        assert gradient.max() < 1e-7
        assert np.abs(gradient[solution > 0]).max() < 1e-7
