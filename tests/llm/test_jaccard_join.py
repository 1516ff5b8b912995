"""Near-duplicate groups match an all-pairs comparison regardless of partitioning."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from meterhouse.llm import arrays
from meterhouse.llm.components import EDGE_SCHEMA, connected_components
from meterhouse.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
    build_slice_pair_tiles,
)
from meterhouse.llm.set_join import (
    InvertedIndex,
    Sets,
    choose_boundary,
    cluster_similar_sets,
)
from meterhouse.sources.inline import create_inline_table
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    split_lowercase_words,
    make_documents,
    table,
)


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = split_lowercase_words(text)
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def find_component_roots(n_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    roots = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        if low != high:
            roots = [low if root == high else root for root in roots]
    return roots


def brute_force(sets: list[set], percent: int = 80) -> list[int]:
    pairs = combinations(enumerate(sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= percent * len(a | b)
    ]
    return find_component_roots(len(sets), edges)


def make_corpus() -> list[str | None]:
    generator = TextGenerator()
    base = generator.text(100)
    passage = generator.text(90)
    eight_words = generator.text(8)
    long_text = generator.text(20_000)
    chain = [generator.text(120)]
    for _ in range(25):
        chain.append(generator.edited(chain[-1], 2))
    texts = [
        *(generator.edited(base, generator.random.randint(0, 5)) for _ in range(120)),
        *(
            f"{passage} {generator.text(generator.random.randint(8, 25))}"
            for _ in range(40)
        ),
        *chain,
        # A Jaccard similarity of 4/5 is exactly at the default threshold; 3/4 is below it.
        eight_words,
        f"{eight_words} more",
        eight_words.rpartition(" ")[0],
        *(
            "two words",
            "TWO\twords",
            "two words two",
            "words two",
            "go " * 5,
            "go " * 50,
            "go " * 4,
        ),
        long_text,
        generator.edited(long_text, 100),
        *EDGE_CASE_TEXTS * 2,
    ]
    generator.random.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "settings",
    [
        JoinSettings(),
        JoinSettings(slice_sets=12, block_bytes=30_000),
        JoinSettings(percent=60, slice_sets=30),
    ],
)
def test_matches_brute_force(spark, settings):
    texts = make_corpus()
    sets = list(map(shingles, texts))
    actual = collect_by_id(
        find_near_duplicate_groups(make_documents(spark, texts), settings)
    )
    assert [actual[doc_id]["n_shingles"] for doc_id in range(len(texts))] == list(
        map(len, sets)
    )
    assert [
        actual[doc_id]["component_id"] for doc_id in range(len(texts))
    ] == brute_force(sets, settings.percent)


def test_keeps_one_document_per_group(spark):
    generator = TextGenerator()
    text = generator.text(200)
    other_text = generator.text(200)
    rows = [
        (5, text),
        (3, f"{text} end"),
        (3, f"{text} end"),
        (9, other_text),
        (None, other_text),
        (7, None),
        (8, None),
    ]
    deduplicated = drop_near_duplicates(
        table(spark, [(*row, "x") for row in rows], "component_id string")
    )
    assert deduplicated.columns == ["doc_id", "text", "component_id"]
    assert Counter(row.doc_id for row in deduplicated.collect()) == {
        3: 1,
        9: 1,
        None: 1,
        7: 1,
        8: 1,
    }


def test_skips_self_join_for_connected_hot_group(spark):
    """With 1,000 members in 100 slices, only the unconnected member is replicated to every slice, including its own."""
    members = spark.range(1000).selectExpr("0L AS pivot", "id AS doc_id", "0.1 AS load")
    components = spark.range(1, 999).selectExpr("id AS node", "0L AS root")
    assert build_slice_pair_tiles(members, components).count() == 999 + 100 + 1


def make_ordered_sets(raw_sets: list[set[int]]) -> Sets:
    frequencies = Counter(element for raw_set in raw_sets for element in raw_set)
    shared_by_set = [
        sorted(
            (e for e in raw_set if frequencies[e] > 1),
            key=lambda e: (frequencies[e], e),
        )
        for raw_set in raw_sets
    ]
    elements = arrays.mix64(
        np.array([element for shared in shared_by_set for element in shared], np.uint64)
    )
    return Sets(
        elements,
        arrays.counts_to_offsets(np.array(list(map(len, shared_by_set)))),
        np.array(list(map(len, raw_sets))),
    )


@pytest.mark.parametrize("boundary", [None, 0, 6, 12, 100])
@pytest.mark.parametrize("percent", [50, 80, 100])
def test_clusters_match_brute_force_for_any_boundary(boundary, percent):
    for seed in range(10):
        rng = random.Random(seed)
        unique_by_set = [set(range(100 * n, 100 * n + n % 3)) for n in range(1, 60)]
        raw_sets = [
            unique | set(rng.sample(range(20), rng.randint(1, 16)))
            for unique in unique_by_set
        ]
        assert cluster_similar_sets(
            make_ordered_sets(raw_sets), percent, boundary
        ).tolist() == brute_force(raw_sets, percent)


def test_boundary_separates_small_sets_of_common_elements_from_large_sets():
    small_sets = [set(range(8)) | {100 + n // 2, 1000 + n // 2} for n in range(200)]
    sets = make_ordered_sets(
        [*small_sets, set(range(5000, 5500)), set(range(5000, 5501))]
    )
    assert (
        choose_boundary(
            sets, InvertedIndex(sets.elements, sets.offsets).list_lengths(), 80
        )
        == 10
    )


def test_finds_components_spanning_multiple_tasks(spark):
    shuffled_nodes = random.Random(1).sample(range(40, 70), 30)
    edges = [
        *((n, n + 1) for n in range(39)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((99, n) for n in range(75, 99)),
        (71, 71),
    ]
    actual = dict(
        connected_components(
            create_inline_table(spark, edges, EDGE_SCHEMA), edges_per_task=35
        ).collect()
    )
    assert actual == {
        node: root
        for node, root in enumerate(find_component_roots(100, edges))
        if node != root
    }
