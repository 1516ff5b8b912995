"""Score documents by their log probability under language models trained on the corpus.

Two models are fitted on all training documents: a causal self-attention model over subwords, and a
unigram word model as the baseline. Words are partitioned by hash before being counted and split into
subwords, so each distinct word is tokenized once and the vocabulary is never broadcast. Each task then
trains the attention model on its own documents, and the weights are averaged across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, posexplode, xxhash64

from meterhouse.llm import arrays
from meterhouse.llm.attention import AttentionModel, ModelConfig, Trainer
from meterhouse.llm.blocks import (
    BLOCK_BYTES,
    LookupResponse,
    Columns,
    LookupRequest,
    partition_into_blocks,
)
from meterhouse.llm.expressions import doc_id, text_or_empty
from meterhouse.llm.staging import store
from meterhouse.llm.subwords import Vocabulary

# Additive smoothing pseudocount for each word. All out-of-vocabulary words share a single pseudocount.
SMOOTHING = 0.1

_BATCH_BYTES = 4 * 1024 * 1024
_ENCODED_SCHEMA = """
    doc_id long, held_out boolean, n_words long, n_known_words long, n_credited long, log_counts double,
    n_subwords long, ids binary"""


def score_documents(
    documents: DataFrame,
    held_out: Column,
    vocabulary: Vocabulary,
    settings: ModelConfig = ModelConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score all documents.

    A text's tokens are its ASCII-lowercased words plus an end token. Returns one row per input row:
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (total
    training tokens), ``base_score`` (log10 probability under the smoothed unigram model), ``score``
    (log10 probability under the attention model) and ``n_subwords`` (including the end token).

    A null or empty text consists of the end token only. A null ``held_out`` is treated as false. IDs are
    passed through and may be null, and duplicate rows are counted separately. With no training documents,
    the subword distribution is uniform. Other columns are ignored. Identical texts get identical scores,
    but the attention model varies slightly with how Spark partitions the training data.
    """
    encoded_df = _encode_documents(documents, held_out, vocabulary, block_bytes)
    training_df = encoded_df.where(~col("held_out"))
    totals = training_df.agg(
        count("*"), F.sum("n_words"), F.sum("n_credited"), F.sum("n_subwords")
    ).first()
    n_end_tokens, n_words, n_distinct_words, n_subwords = (
        total or 0 for total in totals
    )
    model = _train(training_df, n_subwords, vocabulary.size + 1, settings)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches_by_bytes(batches, "ids", _BATCH_BYTES):
            ids, offsets = arrays.from_binary(batch["ids"], _id_type(len(model.rows)))
            scores = arrays.segment_sum(
                model.log_probabilities(ids, offsets), offsets
            ) / np.log(10)
            yield batch.drop_columns("ids").append_column("score", pa.array(scores))

    is_end_token_known = int(n_end_tokens > 0)
    n_tokens = col("n_words") + 1
    log_normalizer = math.log10(
        n_words + n_end_tokens + SMOOTHING * (n_distinct_words + is_end_token_known + 1)
    )
    return encoded_df.mapInArrow(
        score_partition, encoded_df.drop("ids").schema.add("score", "double")
    ).select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (col("n_known_words") + is_end_token_known).alias("n_known"),
        lit(n_words + n_end_tokens).cast("long").alias("train_tokens"),
        (
            col("log_counts")
            + math.log10(n_end_tokens + SMOOTHING)
            - n_tokens * log_normalizer
        ).alias("base_score"),
        "score",
        "n_subwords",
    )


def _encode_documents(
    documents: DataFrame, held_out: Column, vocabulary: Vocabulary, block_bytes: int
) -> DataFrame:
    """Encode each document as subword IDs and aggregate the training counts of its words.

    Each distinct training word is attributed to one training document, so ``n_credited`` sums to the
    distinct word count.
    """
    input_df = documents.select(
        doc_id(), text_or_empty(), coalesce(held_out, lit(False)).alias("held_out")
    )
    blocks = partition_into_blocks(input_df, block_bytes).consult(
        _build_word_request,
        {"word": "string", "count": "int"},
        partial(_count_and_encode_words, vocabulary=vocabulary),
        {"count": "long", "is_credited": "boolean", "ids": "binary"},
    )
    return store(
        blocks.finish(partial(_encode_block, end_id=vocabulary.size), _ENCODED_SCHEMA),
        "encoded-documents",
    )


def _index_words(
    documents: pa.RecordBatch,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct words sorted by hash, their hashes, each occurrence's word index and the document offsets."""
    words, offsets = arrays.split_words(pc.ascii_lower(documents["text"]))
    dict_encoded = words.dictionary_encode()
    hashes = arrays.hash_words(dict_encoded.dictionary)
    order = np.argsort(hashes)
    return (
        dict_encoded.dictionary.take(order),
        hashes[order],
        np.argsort(order)[dict_encoded.indices.to_numpy()],
        offsets,
    )


def _is_training(documents: pa.RecordBatch) -> np.ndarray:
    return ~documents["held_out"].to_numpy(zero_copy_only=False)


def _build_word_request(
    documents: pa.RecordBatch, _: LookupResponse | None
) -> LookupRequest:
    words, hashes, word_indices, offsets = _index_words(documents)
    counts = np.bincount(
        word_indices[np.repeat(_is_training(documents), np.diff(offsets))],
        minlength=len(words),
    )
    return LookupRequest(hashes, {"word": words, "count": counts.astype(np.int32)})


def _count_and_encode_words(
    questions: Mapping[str, pa.Array], vocabulary: Vocabulary
) -> Columns:
    dict_encoded = questions["word"].dictionary_encode()
    counts = questions["count"].to_numpy()
    word_indices = dict_encoded.indices.to_numpy()
    training_rows = np.flatnonzero(counts)
    is_credited = np.zeros(len(word_indices), bool)
    is_credited[
        training_rows[np.unique(word_indices[training_rows], return_index=True)[1]]
    ] = True
    ids, offsets = arrays.from_binary(
        vocabulary.encoder.encode_words(dict_encoded.dictionary), np.uint32
    )
    return {
        "count": np.bincount(word_indices, counts).astype(np.int64)[word_indices],
        "is_credited": is_credited,
        "ids": arrays.to_binary(
            ids.astype(_id_type(vocabulary.size + 1)), offsets
        ).take(word_indices),
    }


def _encode_block(
    documents: pa.RecordBatch, answers: LookupResponse, end_id: int
) -> pa.Table:
    _, _, word_indices, offsets = _index_words(documents)
    ids, id_offsets = arrays.from_binary(
        answers.columns["ids"].take(word_indices), _id_type(end_id + 1)
    )
    n_subwords = np.diff(id_offsets[offsets]) + 1
    is_first_training_doc = (
        np.arange(len(documents)) == _is_training(documents).argmax()
    )
    return pa.table(
        {
            "doc_id": documents["doc_id"],
            "held_out": documents["held_out"],
            "n_words": np.diff(offsets),
            "n_known_words": arrays.segment_sum(
                (answers["count"] > 0)[word_indices], offsets
            ),
            "n_credited": is_first_training_doc * answers["is_credited"].sum(),
            "log_counts": arrays.segment_sum(
                np.log10(answers["count"] + SMOOTHING)[word_indices], offsets
            ),
            "n_subwords": n_subwords,
            "ids": arrays.to_binary(
                np.insert(ids, id_offsets[offsets[1:]], end_id),
                arrays.counts_to_offsets(n_subwords),
            ),
        }
    )


def _id_type(vocab_size: int) -> type[np.unsignedinteger]:
    return np.uint16 if vocab_size <= 2**16 else np.uint32


def _train(
    training_df: DataFrame, n_subwords: int, vocab_size: int, settings: ModelConfig
) -> AttentionModel:
    """Initialize the model from subword counts, warm it up on a sample, then train for one epoch."""
    model = AttentionModel.from_counts(
        _count_subwords(training_df, vocab_size), settings
    )
    sample_modulus = max(n_subwords // settings.warm_up_subwords, 1)
    sample_df = (
        training_df.where(xxhash64("doc_id", "n_subwords") % sample_modulus == 0)
        .select("ids")
        .repartition(1)
    )
    sample_df = sample_df.sortWithinPartitions(xxhash64("ids"))
    model = _train_and_average(
        sample_df, model, settings.learning_rate, settings.warm_up_steps
    )
    return _train_and_average(training_df, model, settings.learning_rate / 2)


def _count_subwords(training_df: DataFrame, vocab_size: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in arrays.split_batches_by_bytes(batches, "ids", _BATCH_BYTES):
            counts += np.bincount(
                arrays.from_binary(batch["ids"], _id_type(vocab_size))[0],
                minlength=vocab_size,
            )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        training_df.select("ids")
        .mapInArrow(count_partition, "id long, n long")
        .groupBy("id")
        .sum("n")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), vocab_size)


def _train_and_average(
    training_df: DataFrame,
    model: AttentionModel,
    learning_rate: float,
    min_steps: int = 0,
) -> AttentionModel:
    """Train a model replica on each partition and average the replicas, weighted by step count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(model, TaskContext.get().partitionId(), learning_rate)
        for batch in arrays.split_batches_by_bytes(batches, "ids", _BATCH_BYTES):
            last_batch = arrays.from_binary(batch["ids"], _id_type(len(model.rows)))
            trainer.learn(*last_batch)
        while 0 < trainer.steps < min_steps:
            trainer.learn(*last_batch)
        if trainer.steps:
            yield pa.record_batch(
                {"steps": [trainer.steps], "weights": [trainer.weights]}
            )

    mean_weights = (
        training_df.select("ids")
        .mapInArrow(train_partition, "steps long, weights array<float>")
        .select("steps", posexplode("weights").alias("number", "weight"))
        .groupBy("number")
        .agg(
            (F.sum(col("weight").cast("double") * col("steps")) / F.sum("steps")).alias(
                "weight"
            )
        )
        .toArrow()
        .sort_by("number")
    )
    return (
        model.with_flat_weights(mean_weights["weight"].to_numpy().astype(np.float32))
        if len(mean_weights)
        else model
    )
