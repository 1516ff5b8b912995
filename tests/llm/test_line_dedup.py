"""Line deduplication removes repeated chunks at any offset and keeps the first occurrence."""

from __future__ import annotations

from itertools import product

import pytest

from meterhouse.llm.line_dedup import remove_repeated_chunks
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    make_documents,
    table,
    words_of,
)


def brute_force(texts: list[str | None], min_lines: int = 2) -> list[str | None]:
    seen, results = set(), []
    for text in texts:
        lines, removed = (text or "").split("\n"), set()
        content_indices = [i for i, line in enumerate(lines) if words_of(line)]
        for first, last in zip(content_indices, content_indices[min_lines - 1 :]):
            chunk = tuple(lines[first : last + 1])
            if chunk in seen:
                removed.update(range(first, last + 1))
            seen.add(chunk)
        results.append(
            None
            if text is None
            else "\n".join(line for i, line in enumerate(lines) if i not in removed)
        )
    return results


@pytest.mark.parametrize("min_lines", [2, 3, 1])
def test_matches_brute_force(spark, min_lines):
    generator = TextGenerator()
    footer = generator.lines(25)
    repeated_lines = generator.lines(3000)
    lines_by_doc = [
        *(
            [*generator.lines(count), *footer, *generator.lines(count % 3)]
            for count in range(40)
        ),
        [line.upper() for line in footer],
        [f"{line}\r" for line in footer],
        [*repeated_lines, "", " ", *repeated_lines, ""],
        *(
            [generator.random.choice(["a", "b", "", " \t"]) for _ in range(30)]
            for _ in range(20)
        ),
    ]
    texts = [
        *("\n".join(lines) for lines in lines_by_doc),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    actual = collect_by_id(
        remove_repeated_chunks(make_documents(spark, texts), min_lines=min_lines)
    )
    assert [actual[doc_id]["text"] for doc_id in range(len(texts))] == brute_force(
        texts, min_lines
    )
    for doc_id, lines in enumerate(lines_by_doc):
        removed = {
            i
            for span in actual[doc_id]["removed"]
            for i in range(span["start"], span["end"])
        }
        assert (actual[doc_id]["n_lines"], actual[doc_id]["n_removed_lines"]) == (
            len(lines),
            len(removed),
        )
        assert actual[doc_id]["text"] == "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )


def test_fully_removes_short_repeated_passages_and_exact_duplicates(spark):
    generator = TextGenerator()
    texts = []
    expected = []
    for length, n_before, n_after in product(range(1, 7), range(3), range(3)):
        passage = generator.lines(length)
        original = generator.lines(2) + passage + generator.lines(2)
        texts += map(
            "\n".join,
            (
                original,
                generator.lines(n_before) + passage + generator.lines(n_after),
                original,
            ),
        )
        expected += [
            [],
            [(n_before, n_before + length)] if length > 1 else [],
            [(0, len(original))],
        ]
    actual = (
        remove_repeated_chunks(make_documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert [row.removed for row in actual] == expected


def test_removes_repeated_passage_regardless_of_offset(spark):
    generator = TextGenerator()
    passage = generator.lines(200)
    texts = ["\n".join(generator.lines(shift) + passage) for shift in range(8)]
    actual = collect_by_id(remove_repeated_chunks(make_documents(spark, texts)))
    assert actual[0]["n_removed_lines"] == 0
    assert all(actual[shift]["n_removed_lines"] == 200 for shift in range(1, 8))


def test_copies_alike_gives_duplicate_documents_identical_output(spark, tiny_slices):
    generator = TextGenerator()
    footer = generator.lines(30)
    first_text, duplicated_text = (
        "\n".join(generator.lines(20) + footer) for _ in range(2)
    )
    actual = collect_by_id(
        remove_repeated_chunks(
            make_documents(spark, [first_text, *[duplicated_text] * 60]),
            copies_alike=True,
        )
    )
    _, without_footer = brute_force([first_text, duplicated_text])
    assert without_footer != duplicated_text
    assert [actual[doc_id]["text"] for doc_id in range(61)] == [
        first_text,
        *[without_footer] * 60,
    ]


def test_null_ids_sort_first_and_duplicate_rows_count_as_one_document(spark):
    text, other_text = ("\n".join(TextGenerator(seed).lines(30)) for seed in (1, 2))
    rows = [
        (1, text, 7, 8),
        (1, text, 7, 8),
        (2, other_text, 7, 8),
        (None, other_text, None, None),
    ]
    result = remove_repeated_chunks(table(spark, rows, "row int, removed int"))
    assert result.columns == [
        "doc_id",
        "text",
        "row",
        "n_lines",
        "n_removed_lines",
        "removed",
    ]
    actual = result.orderBy("doc_id").collect()
    assert [(row.doc_id, row.row) for row in actual] == [
        (None, None),
        (1, 7),
        (1, 7),
        (2, 7),
    ]
    assert [row.n_removed_lines > 0 for row in actual] == [False, False, False, True]
