"""Test substring deduplication against a brute-force count of every sliding window."""

from __future__ import annotations

from collections import Counter

import pytest

from meterhouse.llm.substring_dedup import doubling_lengths, remove_repeated_passages
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    make_documents,
    table,
    words_of,
)


def brute_force(texts: list[str | None], window: int) -> list[set[int]]:
    """Return the word positions covered by a repeated n-gram in each text."""
    doc_ngrams = [
        list(zip(*(words[offset:] for offset in range(window))))
        for words in map(words_of, texts)
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    return [
        {
            pos + n
            for pos, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(window)
        }
        for ngrams in doc_ngrams
    ]


def make_corpus() -> list[str | None]:
    generator = TextGenerator()
    at_threshold, too_short, shared, duplicated = (
        generator.text(count) for count in (35, 34, 80, 200)
    )
    split_window = generator.words(35)
    return [
        *(
            f"{generator.text(20)} {passage} {generator.text(9)}"
            for passage in (at_threshold, too_short) * 2
        ),
        *(f"{generator.text(count)} {shared}" for count in range(30)),
        duplicated,
        duplicated.replace(" ", "\t\n"),
        duplicated.upper(),
        generator.edited(duplicated, 3),
        f"{(repeated := generator.text(40))} {generator.text(5)} {repeated}",
        "la " * 35,
        "lu " * 36,
        # Both halves of this window recur, but separately, on either side of a document boundary.
        " ".join(split_window),
        f"{generator.text(30)} {' '.join(split_window[:18])}",
        f"{' '.join(split_window[17:])} {generator.text(30)}",
        f"{generator.text(30_000)} {shared}",
        *EDGE_CASE_TEXTS,
    ]


@pytest.mark.parametrize(
    ("window", "first_length", "block_bytes"),
    [(35, 9, 20_000), (35, 9, 10**9), (3, 1, 50_000)],
)
def test_matches_brute_force(spark, window, first_length, block_bytes):
    texts = make_corpus()
    actual = collect_by_id(
        remove_repeated_passages(
            make_documents(spark, texts), window, first_length, block_bytes
        )
    )
    for doc_id, (text, removed) in enumerate(zip(texts, brute_force(texts, window))):
        row, words = actual[doc_id], words_of(text)
        assert (row["n_words"], row["n_removed"]) == (len(words), len(removed))
        assert [
            pos for span in row["removed"] for pos in range(span["start"], span["end"])
        ] == sorted(removed)
        assert row["kept_text"] == " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )


def test_detects_duplicates_with_repeated_or_null_ids(spark):
    text = TextGenerator(1).text(40)
    other_text = TextGenerator(2).text(40)
    rows = [(1, text), (1, text), (None, other_text), (None, other_text), (2, None)]
    actual = (
        remove_repeated_passages(table(spark, rows))
        .select("doc_id", "n_removed")
        .collect()
    )
    assert Counter(map(tuple, actual)) == {(1, 40): 2, (None, 40): 2, (2, 0): 1}


def test_all_levels_reuse_text_shuffle(spark):
    result = remove_repeated_passages(make_documents(spark, make_corpus()[:8]))
    result.collect()
    final_plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert final_plan.count("ReusedExchange") >= len(doubling_lengths(9, 35))


def test_lengths_double_up_to_window_size():
    assert doubling_lengths(9, 35) == [9, 18, 35]
    assert doubling_lengths(50, 8) == [8]
    with pytest.raises(ValueError, match="at least one word"):
        doubling_lengths(0, 8)
