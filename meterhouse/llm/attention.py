"""A small causal self-attention language model in NumPy, for training and inference within a task.

One attention layer with a learned relative position bias attends to the subwords before each position. It has
a single head, so the key projection is folded into the query's, and the embeddings serve as values.

A softmax over the whole vocabulary would cost a thousand times more than that layer, so the output is
factored: the network predicts the next subword's frequency class, and the subword's probability within its
class comes from the corpus counts. The probabilities of all subwords sum to 1 at every position.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from meterhouse.llm import arrays

Weights = dict[str, np.ndarray]

# Base-2 exponents are clipped to this magnitude, which is cheaper than subtracting each row's maximum.
_MAX_EXPONENT = 40.0
_TO_BASE_2 = math.log2(math.e)
# Additive smoothing, so that no subword has zero probability.
_PSEUDO_COUNT = 0.01
# Decay rates of Adam's first and second moment estimates.
_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.99


@dataclass(frozen=True)
class ModelConfig:
    """Model architecture and training hyperparameters.

    Attributes:
        width: embedding dimension.
        context: subwords per window.
        stride: subwords scored per window. The rest overlap the previous window and serve as context.
        classes: number of output classes, of roughly equal total frequency.
        embeddings: number of most frequent subwords with their own embedding. The others share one per class.
        batch_windows: windows per training step.
        warm_up_steps: minimum number of warm-up steps, run in a single task. Weights can only be averaged
            once they have moved away from their random initialization in a common direction.
        warm_up_subwords: approximate size of the warm-up sample. The main training pass covers all subwords.
    """

    width: int = 16
    context: int = 16
    stride: int = 12
    classes: int = 16
    embeddings: int = 1024
    batch_windows: int = 256
    warm_up_steps: int = 250
    warm_up_subwords: int = 1_000_000
    learning_rate: float = 0.02
    seed: int = 0


class Windows(NamedTuple):
    """A batch of windows with the previous subword's embedding index and the target class at each position."""

    inputs: np.ndarray
    targets: np.ndarray
    is_scored: np.ndarray

    def target_cells(self, num_classes: int) -> np.ndarray:
        """Return the indices of the target classes in a flattened (position, class) array."""
        return (
            np.arange(0, self.targets.size * num_classes, num_classes)
            + self.targets.ravel()
        )


@dataclass(frozen=True)
class AttentionModel:
    """The network's weights, plus each subword id's embedding index, class and within-class log probability.

    The last id is the end-of-text token, which also precedes the first subword of a text.
    """

    settings: ModelConfig
    rows: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray
    weights: Weights

    @classmethod
    def from_counts(cls, counts: np.ndarray, settings: ModelConfig) -> AttentionModel:
        """Initialize an untrained model that predicts the unigram distribution."""
        probs = (counts + _PSEUDO_COUNT) / (counts + _PSEUDO_COUNT).sum()
        frequency_order = np.argsort(-probs, kind="stable")
        ranks = np.argsort(frequency_order)
        classes = _assign_frequency_classes(probs[frequency_order], settings.classes)[
            ranks
        ]
        class_probs = np.bincount(classes, probs)
        rng = np.random.default_rng(settings.seed)
        dim = settings.width
        weights = {
            "embedding": rng.normal(
                0, 0.3, (settings.embeddings + len(class_probs), dim)
            ),
            "query": rng.normal(0, 0.3 / np.sqrt(dim), (dim, dim)),
            "distance_bias": -0.3 * np.arange(settings.context),
            "output": np.zeros((dim, len(class_probs))),
            "output_bias": np.log(class_probs),
        }
        rows = np.where(
            ranks < settings.embeddings, ranks, settings.embeddings + classes
        )
        weights = {name: values.astype(np.float32) for name, values in weights.items()}
        return cls(
            settings, rows, classes, np.log(probs / class_probs[classes]), weights
        )

    def flat_weights(self) -> np.ndarray:
        """Concatenate all weights into one vector."""
        return np.concatenate([values.ravel() for values in self.weights.values()])

    def with_flat_weights(self, vector: np.ndarray) -> AttentionModel:
        """Return a copy of the model whose weights are views of the given float32 vector."""
        parts = np.split(
            vector, np.cumsum([values.size for values in self.weights.values()])[:-1]
        )
        reshaped = {
            name: part.reshape(values.shape)
            for (name, values), part in zip(self.weights.items(), parts)
        }
        return replace(self, weights=reshaped)

    def log_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each subword, given the preceding subwords in its window."""
        batches = iter_window_batches(ids, offsets, self, self.settings.stride)
        class_probs = map(_Network(self.weights).target_probabilities, batches)
        return np.log(
            np.concatenate([np.zeros(0, np.float32), *class_probs])
        ) + self.log_shares.take(ids)

    def gradient(self, batch: Windows) -> np.ndarray:
        """Return the gradient of the batch's mean negative log-likelihood, laid out like ``flat_weights``."""
        gradients = _Network(self.weights).gradients(batch)
        return np.concatenate(
            [gradients[name].ravel() for name in self.weights], dtype=np.float32
        )


class _Network:
    """Forward and backward passes for one set of weights.

    There are fewer embeddings than positions in a batch, so projections are precomputed on the embedding
    table. The output layer is linear, so it can be applied before attention instead of after it.
    Exponentials use base 2, which is faster.
    """

    def __init__(self, weights: Weights) -> None:
        positions = np.arange(len(weights["distance_bias"]))
        self._weights = weights
        self._distances = positions[:, None] - positions
        self._queries = weights["embedding"] @ (weights["query"] * _TO_BASE_2)
        # Attention and the residual connection each contribute half of the bias.
        logits = (
            weights["embedding"] @ weights["output"] + weights["output_bias"] / 2
        ) * _TO_BASE_2
        self._logits = logits.clip(-_MAX_EXPONENT / 2, _MAX_EXPONENT / 2)
        # Causal mask: future positions get zero attention weight.
        self._mask = np.exp(weights["distance_bias"])[self._distances] * (
            self._distances >= 0
        )

    def target_probabilities(self, batch: Windows) -> np.ndarray:
        """Return the probability of the target class at each scored position."""
        *_, exps = self._forward(batch.inputs)
        return (
            exps.take(batch.target_cells(exps.shape[-1])) / _row_sums(exps).ravel()
        )[batch.is_scored.ravel()]

    def gradients(self, batch: Windows) -> Weights:
        """Compute the gradient of the mean loss with respect to each weight."""
        weights, (embedded, query, attention, token_logits, d_logits) = (
            self._weights,
            self._forward(batch.inputs),
        )
        loss_weights = batch.is_scored[..., None] * np.float32(
            1 / np.count_nonzero(batch.is_scored)
        )
        d_logits *= loss_weights / _row_sums(d_logits)
        d_logits.ravel()[batch.target_cells(d_logits.shape[-1])] -= loss_weights.ravel()

        d_scores = d_logits @ _batch_transpose(token_logits)
        d_scores -= _row_sums(d_scores * attention)
        d_scores *= attention
        d_token_logits = attention.transpose(0, 2, 1) @ d_logits
        d_token_logits += d_logits
        # A batched matmul is faster than a single tall one, whose operands BLAS would first repack.
        inputs, d_token_logits, d_query, d_inputs = (
            values.reshape(len(self._mask), -1, values.shape[-1])
            for values in (
                embedded,
                d_token_logits,
                d_scores @ embedded,
                d_scores.transpose(0, 2, 1) @ query,
            )
        )

        # Gradients reach an embedding through its key, query and logits. The last two were scaled to base 2.
        d_inputs *= _TO_BASE_2**-2
        d_inputs += d_query @ np.ascontiguousarray(weights["query"].T / _TO_BASE_2)
        d_inputs += d_token_logits @ np.ascontiguousarray(weights["output"].T)
        d_pair_bias = _column_sums(d_scores.reshape(len(d_scores), -1)) / _TO_BASE_2
        return {
            "embedding": _scatter_add_rows(
                d_inputs.reshape(loss_weights.size, -1),
                batch.inputs.ravel(),
                len(self._queries),
            ),
            "query": (inputs.transpose(0, 2, 1) @ d_query).sum(axis=0) / _TO_BASE_2,
            "distance_bias": np.bincount(np.abs(self._distances).ravel(), d_pair_bias),
            "output": (inputs.transpose(0, 2, 1) @ d_token_logits).sum(axis=0),
            "output_bias": _column_sums(d_token_logits) / 2,
        }

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each layer's activations, ending with the unnormalized class probabilities."""
        rows = inputs.astype(np.intp)
        tables = (self._weights["embedding"], self._queries, self._logits)
        embedded, query, token_logits = (table.take(rows, axis=0) for table in tables)
        scores = query @ _batch_transpose(embedded)
        attention = np.exp2(
            scores.clip(-_MAX_EXPONENT, _MAX_EXPONENT, out=scores), out=scores
        )
        attention *= self._mask
        attention *= 1 / _row_sums(attention)
        logits = attention @ token_logits
        logits += token_logits
        return embedded, query, attention, token_logits, np.exp2(logits, out=logits)


class Trainer:
    """Trains a copy of a model's weights using Adam with a decaying learning rate."""

    def __init__(self, model: AttentionModel, seed: int, learning_rate: float) -> None:
        self.weights = model.flat_weights()
        self.steps = 0
        self._model = model.with_flat_weights(self.weights)
        self._random = np.random.default_rng(seed)
        self._learning_rate = learning_rate
        self._mean, self._square = np.zeros_like(self.weights), np.zeros_like(
            self.weights
        )

    def learn(self, ids: np.ndarray, offsets: np.ndarray) -> None:
        """Train for one epoch on the given texts, in shuffled, non-overlapping windows."""
        for batch in iter_window_batches(
            ids, offsets, self._model, self._model.settings.context, self._random
        ):
            gradient = self._model.gradient(batch)
            # Keeps the moments of unused embeddings from decaying into slow subnormal numbers.
            gradient += 1e-12
            self.steps += 1
            self._mean += (1 - _MOMENTUM) * (gradient - self._mean)
            self._square += (1 - _SQUARE_MOMENTUM) * (
                gradient * gradient - self._square
            )
            bias_correction = (1 - _SQUARE_MOMENTUM**self.steps) ** 0.5 / (
                1 - _MOMENTUM**self.steps
            )
            step_size = (
                self._learning_rate * bias_correction / (1 + self.steps / 100) ** 0.5
            )
            self.weights -= step_size * self._mean / (np.sqrt(self._square) + 1e-7)


def iter_window_batches(
    ids: np.ndarray,
    offsets: np.ndarray,
    model: AttentionModel,
    stride: int,
    rng: np.random.Generator | None = None,
) -> Iterator[Windows]:
    """Yield batches of windows, ``stride`` apart within each text, so that each subword is scored exactly once.

    A text's first window scores all its positions; later windows skip their overlap with the previous one.
    """
    context = model.settings.context
    end_id = len(model.rows) - 1
    overlap = context - stride
    positions = np.arange(context)
    window_offsets = arrays.counts_to_offsets(
        np.maximum((np.diff(offsets) - overlap + stride - 1) // stride, 1)
    )
    doc_idx = arrays.parent_indices(window_offsets)
    window_idx = arrays.local_positions(window_offsets)
    order = np.arange(len(doc_idx)) if rng is None else rng.permutation(len(doc_idx))
    num_rows = len(model.weights["embedding"])
    rows = model.rows.astype(np.min_scalar_type(num_rows))
    row_to_class = np.zeros(num_rows, np.intp)
    row_to_class[rows] = model.classes
    # Every text ends with the end-of-text token, which doubles as the start token of the next.
    spans = sliding_window_view(
        np.pad(rows.take(ids), (1, context), constant_values=rows[end_id]), context + 1
    )
    starts = offsets[doc_idx] + window_idx * stride
    lengths = np.minimum(np.diff(offsets)[doc_idx] - window_idx * stride, context)
    length_masks = positions < np.arange(context + 1)[:, None]
    masks = np.stack([length_masks, length_masks & (positions >= overlap)])
    for batch_start in range(0, len(order), model.settings.batch_windows):
        indices = order[batch_start : batch_start + model.settings.batch_windows]
        span = spans[starts[indices]]
        yield Windows(
            span[:, :-1],
            row_to_class.take(span[:, 1:]),
            masks[np.minimum(window_idx[indices], 1), lengths[indices]],
        )


def _assign_frequency_classes(sorted_probs: np.ndarray, num_classes: int) -> np.ndarray:
    """Bin subwords sorted by descending frequency; each class gets an equal share of the remaining probability."""
    cumulative = np.cumsum(sorted_probs)
    classes = np.zeros(len(sorted_probs), np.intp)
    start = 0
    for class_id in range(num_classes):
        classes[start:] = class_id
        assigned_mass = cumulative[start - 1] if start else 0.0
        end = int(
            np.searchsorted(
                cumulative,
                assigned_mass + (1 - assigned_mass) / (num_classes - class_id),
            )
        )
        start = min(max(end, start + 1), len(classes))
    return classes


def _batch_transpose(matrices: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(matrices.transpose(0, 2, 1))


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum over the last axis, keeping it. For short rows, a matmul with ones is several times faster than ``sum``."""
    num_columns = values.shape[-1]
    return (
        values.reshape(-1, num_columns) @ np.ones(num_columns, values.dtype)
    ).reshape(*values.shape[:-1], 1)


def _column_sums(values: np.ndarray) -> np.ndarray:
    matrix = values.reshape(-1, values.shape[-1])
    return np.ones(len(matrix), values.dtype) @ matrix


def _scatter_add_rows(
    values: np.ndarray, rows: np.ndarray, num_rows: int
) -> np.ndarray:
    """Sum ``values`` into a new matrix at the row indices given by ``rows``."""
    order = np.argsort(rows, kind="stable")
    rows = rows.take(order)
    sums = np.zeros((num_rows, values.shape[1]), values.dtype)
    starts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
    # Adding pairs of columns as complex numbers halves the work.
    packed_dtype = (
        values.dtype if values.shape[1] % 2 else np.result_type(values, np.complex64)
    )
    sums[rows[starts]] = np.add.reduceat(
        values.take(order, axis=0).view(packed_dtype), starts
    ).view(values.dtype)
    return sums
