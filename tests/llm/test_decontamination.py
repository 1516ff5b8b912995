"""Decontamination detects verbatim and re-parameterised benchmark questions and ignores near misses."""

from __future__ import annotations

from itertools import product

import pytest

from meterhouse.llm import decontamination
from meterhouse.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    find_matching_windows,
)
from meterhouse.llm.queries import benchmark_decontamination, read_table
from meterhouse.sources.inline import create_inline_table
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    make_documents,
    table,
)

# Synthetic question with fictional names.
QUESTION_TEMPLATE = (
    "{a} buys {n} {unit} of flour and gives {m} {unit} to {b}. Then {c} bakes bread with half of what is left, "
    "and {d} sells the rest. How much flour does {e} sell?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    a="Mara", b="Tobin", c="Mara", d="Tobin", e="Tobin", n="12", m="3", unit="kg"
)


def make_benchmark(spark, *rows):
    return create_inline_table(
        spark, rows or [(1, ORIGINAL_QUESTION)], "item_id long, text string"
    )


@pytest.mark.parametrize("hashes_per_pass", [20, decontamination.HASHES_PER_PASS])
def test_classifies_leaks_and_ignores_near_misses(spark, monkeypatch, hashes_per_pass):
    monkeypatch.setattr(decontamination, "HASHES_PER_PASS", hashes_per_pass)
    generator = TextGenerator()
    renamed = {"a": "Élodie", "b": "Quill", "c": "Élodie", "d": "Quill", "e": "Quill"}
    values = {"n": "1,250.5", "m": "seven", "unit": "pounds"}
    verbatim = [
        ORIGINAL_QUESTION,
        f"{generator.text(30_000)} {ORIGINAL_QUESTION} {generator.text(10)}",
        ORIGINAL_QUESTION.lower(),
        ORIGINAL_QUESTION.upper().replace(" ", "\n").replace(",", " ;"),
        " ".join(ORIGINAL_QUESTION.split()[5:18]),
    ]
    reparameterised = [
        QUESTION_TEMPLATE.format(**renamed, **values),
        QUESTION_TEMPLATE.format(**renamed, n="4", m="4", unit="g"),
    ]
    clean = [
        QUESTION_TEMPLATE.format(
            a="Ansel", b="Brix", c="Corin", d="Dova", e="Elm", **values
        ),
        QUESTION_TEMPLATE.format(**dict.fromkeys("abcde", "Ansel"), **values),
        " ".join(ORIGINAL_QUESTION.split()[5:17]),
        " ".join(reversed(ORIGINAL_QUESTION.split())),
        generator.text(500),
        *EDGE_CASE_TEXTS,
    ]
    leaks = collect_by_id(
        find_leaks(
            make_documents(spark, verbatim + reparameterised + clean),
            make_benchmark(spark),
        )
    )
    expected = [False] * len(verbatim) + [True] * len(reparameterised)
    assert {doc_id: row["is_reparameterised"] for doc_id, row in leaks.items()} == dict(
        enumerate(expected)
    )
    assert (leaks[1]["coverage"], leaks[1]["start_token"]) == (1, 30_000)


def test_detects_verbatim_span_followed_by_conflicting_slot(spark):
    prefix = ORIGINAL_QUESTION.partition("Tobin sells")[0]
    leaks = collect_by_id(
        find_leaks(
            make_documents(spark, [prefix, f"{prefix} Was it so?"]),
            make_benchmark(spark),
        )
    )
    assert {
        doc_id: (row["coverage"], row["is_reparameterised"])
        for doc_id, row in leaks.items()
    } == dict.fromkeys(
        (0, 1), (len(prefix.split()) / len(ORIGINAL_QUESTION.split()), False)
    )


def test_detects_every_verbatim_13_gram_regardless_of_context(spark):
    # Synthetic question containing a unit with no preceding number.
    other_question = "how far does the cart roll each day if the road is dry and the old horse never stops to rest"
    texts = [
        " ".join([padding, *words[start : start + 13], padding])
        for words in (ORIGINAL_QUESTION.split(), other_question.split())
        for start, padding in product(range(len(words) - 12), ("Was", "7", "pounds"))
    ]
    leaks = find_leaks(
        make_documents(spark, texts),
        make_benchmark(spark, (1, ORIGINAL_QUESTION), (2, other_question)),
    )
    assert set(collect_by_id(leaks)) == set(range(len(texts)))


def test_handles_edge_case_questions(spark):
    short_question = "what colour is the sky on other planets"
    numeric_question = "1 2 3 4 5 6 7 8 9 10 11 12 13 14"
    empty_rows = (6, None), (7, "")
    questions = make_benchmark(
        spark,
        (5, ORIGINAL_QUESTION),
        (4, ORIGINAL_QUESTION),
        *empty_rows,
        (8, "too short"),
        (9, numeric_question),
        (None, short_question),
    )
    texts = [
        ORIGINAL_QUESTION,
        "far too short",
        numeric_question,
        f"so {short_question}?",
        numeric_question.replace("1", "7"),
    ]
    leaks = find_leaks(make_documents(spark, texts), questions)
    assert {(row.doc_id, row.item_id) for row in leaks.collect()} == {
        (0, 4),
        (1, 8),
        (2, 9),
        (3, None),
    }


def test_questions_shorter_than_window_require_full_verbatim_match(spark):
    # Synthetic benchmark questions.
    capital_question = "What is the capital city of Australia?"
    questions = make_benchmark(
        spark,
        (1, capital_question),
        (2, capital_question.lower()),
        (3, "Add 2 kg"),
        (4, "Zorblat?"),
        (5, "?!"),
    )
    leaked = [
        capital_question,
        f"Quiz: {capital_question.upper()} Canberra.",
        "then add 2 kg",
        "a zorblat, a zorblat",
    ]
    clean = [
        capital_question.replace("Australia", "Peru"),
        "What is the capital city of",
        "Add 3 kg",
        "zorblats",
        *EDGE_CASE_TEXTS,
    ]
    leaks = find_leaks(make_documents(spark, leaked + clean), questions).collect()
    expected = [(0, 1, 0), (0, 2, 0), (1, 1, 1), (1, 2, 1), (2, 3, 1), (3, 4, 1)]
    assert (
        sorted((row.doc_id, row.item_id, row.start_token) for row in leaks) == expected
    )
    assert {(row.coverage, row.is_reparameterised) for row in leaks} == {(1, False)}


def test_common_phrase_does_not_cause_join_explosion(spark):
    generator = TextGenerator()
    phrase = generator.text(12)
    questions = [f"{phrase} {generator.text(18)}" for _ in range(200)]
    documents = make_documents(
        spark,
        [questions[7], *(f"{generator.text(20)} {phrase} end" for _ in range(200))],
    )
    assert (
        find_matching_windows(
            documents, make_benchmark(spark, *enumerate(questions))
        ).count()
        == 30 - 8 + 1
    )


def brute_force_contamination_ratio(text: str, question: str) -> float | None:
    """Compare all windows and return the question's coverage, or None if not a leak. Assumes texts have no slots."""
    doc_words = text.split()
    question_words = question.split()
    alignments = {}
    window_size = min(8, len(question_words))
    for doc_start, question_start in product(
        range(len(doc_words) - window_size + 1),
        range(len(question_words) - window_size + 1),
    ):
        if (
            doc_words[doc_start : doc_start + window_size]
            == question_words[question_start : question_start + window_size]
        ):
            alignments.setdefault(doc_start - question_start, set()).update(
                range(question_start, question_start + window_size)
            )
    coverage = len(set().union(*alignments.values())) / len(question_words)
    return (
        coverage
        if coverage >= 0.7
        or any(len(positions) >= 13 for positions in alignments.values())
        else None
    )


def test_questions_with_shared_phrases_match_brute_force(spark):
    generator = TextGenerator()
    phrases = [generator.text(length) for length in (1, 2, 3, 8, 8, 9, 10, 12, 13)]

    def generate_texts(count: int, max_phrases: int) -> list[str]:
        sizes = (generator.random.randint(1, max_phrases) for _ in range(count))
        return sorted(
            {" ".join(generator.random.choices(phrases, k=size)) for size in sizes}
        )

    documents = generate_texts(60, 5)
    questions = generate_texts(40, 3)
    pairs = product(enumerate(documents), enumerate(questions))
    expected = {
        (doc_id, item_id): coverage
        for (doc_id, text), (item_id, question) in pairs
        if (coverage := brute_force_contamination_ratio(text, question))
    }
    leaks = find_leaks(
        make_documents(spark, documents), make_benchmark(spark, *enumerate(questions))
    ).collect()
    assert {(row.doc_id, row.item_id): row.coverage for row in leaks} == expected


def test_drops_only_contaminated_rows_with_duplicate_or_null_ids(spark):
    rows = [
        (1, ORIGINAL_QUESTION, "a"),
        (1, ORIGINAL_QUESTION, "a"),
        (1, "harmless", "b"),
        (None, ORIGINAL_QUESTION, "c"),
        (None, None, None),
    ]
    documents = table(spark, rows, "document string")
    assert set(drop_contaminated(documents, make_benchmark(spark)).collect()) == {
        rows[2],
        rows[4],
    }
    assert drop_contaminated(documents, make_benchmark(spark).limit(0)).count() == len(
        rows
    )


def test_job_flags_exactly_the_documents_containing_a_question(spark, medium_dir):
    questions = [
        row.text for row in read_table(spark, medium_dir, "benchmark").collect()
    ]
    documents = read_table(spark, medium_dir).collect()
    actual = collect_by_id(benchmark_decontamination(spark, medium_dir))
    expected = {
        row.doc_id: any(question in row.text for question in questions)
        for row in documents
    }
    assert any(expected.values())
    assert {doc_id: row["contaminated"] for doc_id, row in actual.items()} == expected
