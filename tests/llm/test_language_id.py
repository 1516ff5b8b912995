"""Language filters are accurate on held-out texts and label texts without letters as undetermined."""

from __future__ import annotations

import random
import string

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from meterhouse.llm.language_id import (
    FilterSettings,
    fit_language_filters,
    identify_languages,
)
from meterhouse.llm.queries import language_id, read_table
from tests.llm.made_up import TextGenerator, collect_by_id, make_documents, table


def make_language_generators(count: int) -> dict[str, TextGenerator]:
    """Return a text generator for each synthetic language, one of which uses Greek letters."""
    rng = random.Random(0)
    alphabets = ["αβγδεζηθικλμ", *[string.ascii_lowercase] * (count - 1)]
    syllables_by_language = (
        " ".join("".join(rng.choices(letters, k=2)) for _ in range(10))
        for letters in alphabets
    )
    return {
        f"l{i}": TextGenerator(i, syllables)
        for i, syllables in enumerate(syllables_by_language)
    }


def make_training_table(spark, languages: dict[str, TextGenerator]):
    rows = [
        (0, generator.text(500 if name == "l1" else 400), name)
        for name, generator in languages.items()
    ]
    invalid_rows = (
        (1, languages["l0"].text(900), None),
        (2, None, "silent"),
        (3, "123", "silent"),
    )
    return table(spark, [*rows, *invalid_rows], "lang string")


def test_supports_more_than_eight_languages(spark):
    languages = make_language_generators(11)
    filters = fit_language_filters(make_training_table(spark, languages))
    assert sorted(filters.languages) == sorted(languages)
    texts = [generator.text(15).upper() for generator in languages.values()]
    # A long text is classified by its majority language, not by its prefix.
    texts.append(f"{languages['l2'].text(20_000)} {languages['l9'].text(40_000)}")
    predictions = collect_by_id(
        identify_languages(make_documents(spark, texts), filters)
    )
    assert [predictions[doc_id]["lang_pred"] for doc_id in range(len(texts))] == [
        *languages,
        "l9",
    ]
    assert all(0.5 < row["score"] <= 1 for row in predictions.values())


def test_only_texts_without_letters_are_undetermined(spark):
    filters = fit_language_filters(
        make_training_table(spark, make_language_generators(3))
    )
    predictions = collect_by_id(
        identify_languages(
            make_documents(spark, [None, "", " 12 ?! ½ 🙂", "東", "\x00ж"]), filters
        )
    )
    assert [
        (predictions[n]["lang_pred"], predictions[n]["score"]) for n in range(5)
    ] == [("und", 0)] * 3 + [("l1", 0)] * 2


def test_predicts_undetermined_without_training_labels(spark):
    documents = table(spark, [(1, "some text", None)], "lang string")
    assert identify_languages(documents, fit_language_filters(documents)).collect() == [
        (1, "und", 0)
    ]


def test_corrects_for_false_positives_in_overloaded_filter(spark):
    filters = fit_language_filters(
        make_training_table(spark, make_language_generators(2)),
        FilterSettings(slot_bits=10, probes=2),
    )
    assert filters.false_positive_rates.min() > 0.3
    unseen_hashes = np.random.default_rng(0).integers(0, 2**62, 200_000)
    assert (
        filters.contained_shares(unseen_hashes, np.array([0, len(unseen_hashes)])).max()
        < 0.02
    )


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_filters(
            make_training_table(spark, make_language_generators(3)),
            FilterSettings(max_languages=2),
        )


def test_held_out_accuracy(spark, medium_dir):
    predictions = (
        language_id(spark, medium_dir)
        .where("held_out")
        .join(read_table(spark, medium_dir), "doc_id")
    )
    assert (
        predictions.agg(avg((col("lang_pred") == col("lang")).cast("int"))).first()[0]
        > 0.97
    )
