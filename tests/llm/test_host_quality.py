"""Quality metrics match a brute-force reference, and hosts are filtered by smoothed failure rate."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from meterhouse.llm.host_quality import (
    fit_beta_prior,
    evaluate_quality,
    filter_quality_documents,
)
from meterhouse.sources.inline import create_inline_table
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    make_documents,
    table,
    words_of,
)


def brute_force(text: str | None) -> dict:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    }


def test_metrics_match_brute_force(spark):
    generator = TextGenerator()
    passage = generator.text(25)
    texts = [
        generator.text(49),
        generator.text(50),
        f"{passage} {generator.text(50)} {passage}",
        f"{passage} {generator.text(49)} {passage}",
        *("a a a", "a a a a", "a b", "ab c d a bc d", "x\n\n \nx\nx \nx\r\n \nx"),
        *(
            " ".join(generator.random.choices("abcde", k=count))
            for count in range(3, 90, 3)
        ),
        f"{passage} {generator.text(60_000)} {passage}",
        "spam " * 60_000,
        *EDGE_CASE_TEXTS,
    ]
    actual = collect_by_id(evaluate_quality(make_documents(spark, texts), lit("only")))
    for doc_id, text in enumerate(texts):
        assert actual[doc_id] == actual[doc_id] | brute_force(text)
    assert [actual[doc_id]["kept"] for doc_id in range(4)] == [False, True, True, False]


def test_reports_each_failed_rule_by_name(spark):
    # Synthetic texts, each deliberately corrupted to fail one rule.
    generator = TextGenerator()
    texts_by_rule = {
        "too_short": generator.text(10),
        "repetitive": f"{generator.text(10)} " * 10,
        "symbols": " | ".join(generator.words(80)),
        "shouting": generator.text(80).upper(),
        "duplicate_lines": "\n".join([generator.text(200), *["menu"] * 10]),
    }
    actual = collect_by_id(
        evaluate_quality(make_documents(spark, texts_by_rule.values()), lit(None))
    )
    assert [actual[doc_id]["failed_rules"] for doc_id in range(len(texts_by_rule))] == [
        [name] for name in texts_by_rule
    ]


def test_drops_all_documents_from_host_with_high_failure_rate(spark, tiny_slices):
    generator = TextGenerator()
    counts = {"spam": (45, 5), "unlucky": (2, 1), "hot": (20, 180), None: (30, 2)}
    counts |= {f"usual{n}": (1 + n % 3, 18) for n in range(12)}
    rows = [
        (generator.text(size), host)
        for host, (n_failing, n_passing) in counts.items()
        for size in [5] * n_failing + [60] * n_passing
    ]
    documents = table(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], "host string"
    )

    rates = dict(
        evaluate_quality(documents, col("host"))
        .select("host", "host_failure_rate")
        .distinct()
        .collect()
    )
    assert rates[None] is None
    assert rates["hot"] == pytest.approx(0.1, abs=0.01)
    assert rates["hot"] < rates["unlucky"] < 0.5 < rates["spam"] < 0.9
    retained_counts = Counter(
        row.host for row in filter_quality_documents(documents, col("host")).collect()
    )
    assert retained_counts == {
        host: n_passing for host, (_, n_passing) in counts.items() if host != "spam"
    }


def test_fit_beta_prior_recovers_distribution_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(2, 60, 4000).tolist()
    counts = [(size, rng.binomial(size, rng.beta(2, 8))) for size in sizes]
    prior = fit_beta_prior(
        create_inline_table(spark, counts, "documents long, failures long")
    )
    assert prior.mean == pytest.approx(0.2, abs=0.01)
    assert prior.weight == pytest.approx(10, rel=0.15)
