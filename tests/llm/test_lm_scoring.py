"""The attention model is causal, normalized and trainable, and the baseline word counts are exact."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from meterhouse.llm import arrays
from meterhouse.llm.attention import AttentionModel, ModelConfig, iter_window_batches
from meterhouse.llm.lm_scoring import score_documents
from meterhouse.llm.subwords import Vocabulary
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    split_lowercase_words,
    make_documents,
    table,
)

END_TOKEN_ID = 11
TINY_MODEL_SETTINGS = ModelConfig(
    width=4, context=6, stride=4, classes=4, embeddings=8, batch_windows=5
)


@pytest.fixture(scope="module")
def model() -> AttentionModel:
    """Return a model with a 12-token vocabulary and random weights."""
    untrained = AttentionModel.from_counts(
        np.arange(END_TOKEN_ID + 1.0) ** 2, TINY_MODEL_SETTINGS
    )
    weights = np.random.default_rng(0).normal(0, 0.6, len(untrained.flat_weights()))
    return untrained.with_flat_weights(weights.astype(np.float32))


def compute_unbatched_log_probs(model: AttentionModel, ids: list[int]) -> list[float]:
    """Compute each subword's log probability from its context window, without batching or masking."""
    weights = model.weights
    inputs = [END_TOKEN_ID, *ids]
    log_probs = []
    for position, target in enumerate(ids):
        start = (
            0
            if position < TINY_MODEL_SETTINGS.context
            else (
                (position - TINY_MODEL_SETTINGS.context) // TINY_MODEL_SETTINGS.stride
                + 1
            )
            * TINY_MODEL_SETTINGS.stride
        )
        context = weights["embedding"][model.rows[inputs[start : position + 1]]]
        scores = np.exp(
            context @ (context[-1] @ weights["query"])
            + weights["distance_bias"][: len(context)][::-1]
        )
        hidden = context[-1] + scores / scores.sum() @ context
        exp_logits = np.exp(hidden @ weights["output"] + weights["output_bias"])
        log_probs.append(
            math.log(exp_logits[model.classes[target]] / exp_logits.sum())
            + model.log_shares[target]
        )
    return log_probs


def test_windows_score_each_subword_once_from_preceding_context(model):
    rng = np.random.default_rng(1)
    sequences = [
        [*rng.integers(0, END_TOKEN_ID, length).tolist(), END_TOKEN_ID]
        for length in (*range(16), 100)
    ]
    scores = model.log_probabilities(
        np.concatenate(sequences),
        arrays.counts_to_offsets(np.array(list(map(len, sequences)))),
    )
    assert scores == pytest.approx(
        [
            score
            for ids in sequences
            for score in compute_unbatched_log_probs(model, ids)
        ],
        abs=1e-4,
    )


def test_probabilities_sum_to_one(model):
    sequences = (
        np.array([3, 9, 0, 10, 7, 7, 2, candidate, END_TOKEN_ID])
        for candidate in range(END_TOKEN_ID + 1)
    )
    scores = [model.log_probabilities(ids, np.array([0, 9]))[7] for ids in sequences]
    assert np.exp(scores).sum() == pytest.approx(1, abs=1e-5)


def test_gradient_matches_finite_differences(model):
    ids = np.array([3, 9, 0, 10, 7, 7, 2, 8, END_TOKEN_ID, 5, END_TOKEN_ID])
    offsets = np.array([0, 9, 11])
    (batch,) = iter_window_batches(ids, offsets, model, TINY_MODEL_SETTINGS.stride)
    weights = model.flat_weights().astype(np.float64)

    def compute_loss(delta: np.ndarray) -> float:
        return (
            -model.with_flat_weights(weights + delta)
            .log_probabilities(ids, offsets)
            .mean()
        )

    numerical_gradient = [
        (compute_loss(step) - compute_loss(-step)) / 2e-5
        for step in 1e-5 * np.eye(len(weights))
    ]
    assert model.gradient(batch) == pytest.approx(numerical_gradient, abs=1e-4)


def test_base_scores_match_brute_force(spark):
    generator = TextGenerator()
    texts = [
        *(generator.text(count * 3).title() for count in range(60)),
        generator.text(30_000),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    tokens_by_doc = [[*split_lowercase_words(text), None] for text in texts]
    counts = Counter(
        token
        for doc_id, tokens in enumerate(tokens_by_doc)
        if doc_id % 4
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    held_out = col("doc_id") % 4 == 0
    actual = collect_by_id(
        score_documents(
            make_documents(spark, texts),
            held_out,
            Vocabulary.load(),
            block_bytes=80_000,
        )
    )
    for doc_id, tokens in enumerate(tokens_by_doc):
        row = actual[doc_id]
        assert (row["held_out"], row["train_tokens"]) == (
            doc_id % 4 == 0,
            counts.total(),
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        base_score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        assert row["base_score"] == pytest.approx(base_score, rel=1e-10)
        assert -math.inf < row["score"] < 0


def test_model_learns_word_order_without_training_on_held_out_texts(spark):
    rng = TextGenerator().random
    phrases = "the red fox runs,a green frog jumps,my old dog sleeps,our small cat eats,his big horse drinks".split(
        ","
    )
    texts = [" ".join(rng.choices(phrases, k=30)) for _ in range(60)]
    shuffled = " ".join(rng.sample(texts[0].split(), 120))
    documents = make_documents(spark, [shuffled, "zebra " * 5000, *texts])
    actual = collect_by_id(
        score_documents(documents, col("doc_id") <= 2, Vocabulary.load())
    )
    assert actual[2]["base_score"] == pytest.approx(actual[0]["base_score"])
    assert actual[0]["score"] < actual[2]["base_score"] < 3 * actual[2]["score"]
    assert actual[1]["score"] / actual[1]["n_subwords"] < -4


def test_subword_distribution_is_uniform_without_training_documents(spark):
    vocabulary = Vocabulary.load()
    rows = score_documents(
        table(spark, [(None, "two words")] * 2), lit(True), vocabulary
    ).collect()
    assert [(row.n_tokens, row.n_known, row.train_tokens) for row in rows] == [
        (3, 0, 0)
    ] * 2
    assert rows[0].base_score == pytest.approx(0)
    assert rows[0].score == pytest.approx(-3 * math.log10(vocabulary.size + 1))
