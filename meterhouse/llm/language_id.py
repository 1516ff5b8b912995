"""Language identification using one bit-sliced Bloom filter of character n-grams per language.

All filters have the same size and hash functions, and each slot stores one bit per language. ANDing
an n-gram's slots therefore yields the bitmask of all languages that contain it in a single lookup.
Per-language hit counts for a text are computed from these bitmasks and corrected for each filter's
false positive rate, so that predictions are not biased towards filters with a higher fill ratio.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_or,
    col,
    desc,
    explode,
    expr,
    lit,
    shiftright,
)

from meterhouse.llm import arrays
from meterhouse.llm.expressions import doc_id, text_or_empty
from meterhouse.sources.scratch import materialize

UNDETERMINED = "und"

_BATCH_BYTES = 256 * 1024
# A task flushes its partial counts when it has buffered more than this many, and when it finishes.
_PENDING_COUNTS = 1_000_000
_COUNTS_SCHEMA = "lang string, gram long, n long"


@dataclass(frozen=True)
class FilterSettings:
    """Bloom filter dimensions and n-gram selection thresholds.

    Attributes:
        gram_length: Number of characters per n-gram.
        slot_bits: Width of a slot index. Each filter has ``2 ** slot_bits`` slots.
        probes: Number of slots per n-gram. Each probe uses ``slot_bits`` bits of the n-gram's 64-bit hash.
        min_share: Minimum relative frequency of an n-gram within a language. This caps each language at
            ``1 / min_share`` n-grams, which prevents its filter from saturating.
        min_relative_share: Minimum ratio of an n-gram's frequency in a language to its highest frequency
            in any language. This filters out quotations and mislabelled documents.
        max_languages: Maximum number of languages; exceeding it raises an error. This bounds the total
            filter size, which is ``2 ** slot_bits`` bits per language.
    """

    gram_length: int = 4
    slot_bits: int = 19
    probes: int = 3
    min_share: float = 1e-5
    min_relative_share: float = 0.3
    max_languages: int = 1024

    def __post_init__(self) -> None:
        if self.slot_bits * self.probes > 64:
            raise ValueError("the probes need more bits than a hash has")


@dataclass(frozen=True)
class LanguageFilters:
    """Fitted per-language Bloom filters.

    Attributes:
        languages: Language labels, sorted by training text size descending and then by name.
        masks: One byte per slot for every eight languages. Language ``i`` is bit ``i % 8`` of row ``i // 8``.
        false_positive_rates: Probability that each language's filter matches an n-gram it does not contain.
    """

    settings: FilterSettings
    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def contained_shares(
        self, ngram_hashes: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Estimate the fraction of each document's n-grams that each language contains."""
        slot_bits = self.settings.slot_bits
        masks = np.full((len(self.masks), len(ngram_hashes)), 0xFF, np.uint8)
        for probe in range(self.settings.probes):
            masks &= self.masks.take(
                (ngram_hashes >> probe * slot_bits) & ((1 << slot_bits) - 1), axis=1
            )
        hits = [
            arrays.segment_sum((masks[index // 8] >> index % 8) & 1, offsets)
            for index in range(len(self.languages))
        ]
        hit_rates = np.stack(hits, axis=1) / np.maximum(np.diff(offsets), 1)[:, None]
        fp_rates = self.false_positive_rates
        return np.clip((hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9), 0, 1)


def fit_language_filters(
    labelled_df: DataFrame, settings: FilterSettings = FilterSettings()
) -> LanguageFilters:
    """Fit filters on the full ``text`` of every row with a ``lang`` and at least one letter, including duplicates."""
    training_df = labelled_df.select(col("lang").cast("string"), text_or_empty()).where(
        col("lang").isNotNull()
    )
    partial_counts_df = training_df.mapInArrow(
        partial(_count_ngrams, length=settings.gram_length), _COUNTS_SCHEMA
    )
    counts_df = materialize(
        partial_counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("n")),
        "language-grams",
    )

    lang_totals_df = (
        counts_df.groupBy("lang")
        .agg(F.sum("n").alias("size"))
        .orderBy(desc("size"), "lang")
    )
    lang_totals = dict(lang_totals_df.take(settings.max_languages + 1))
    if len(lang_totals) > settings.max_languages:
        raise ValueError(
            f"there are more than {settings.max_languages} languages; raise max_languages"
        )

    masks = np.zeros(((len(lang_totals) + 7) // 8, 1 << settings.slot_bits), np.uint8)
    fill_ratios = np.zeros(len(lang_totals))
    if lang_totals:
        for lang_index, slots in _collect_filter_slots(
            counts_df, lang_totals, settings
        ):
            masks[lang_index // 8, slots] |= 1 << lang_index % 8
            fill_ratios[lang_index] = len(slots) / masks.shape[1]
    return LanguageFilters(
        settings, tuple(lang_totals), masks, fill_ratios**settings.probes
    )


def identify_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Predict each document's language from its text alone, without a shuffle.

    Returns ``doc_id``, ``lang_pred`` and ``score`` for each input row. The score is the fraction of the
    text's n-grams that the predicted language contains. Ties, such as for an unknown script, resolve to
    the language with more training text. Null texts and texts without letters get ``und`` with score 0,
    as do all texts if no languages were fitted. IDs are passed through and may be null or duplicated.
    Other columns are ignored.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = pa.array([*filters.languages, UNDETERMINED])
        for batch in arrays.split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            ngram_hashes, offsets = _hash_ngrams(
                batch["text"], filters.settings.gram_length
            )
            scores = (
                filters.contained_shares(ngram_hashes, offsets)
                if filters.languages
                else np.zeros((len(batch), 1))
            )
            label_indices = np.where(
                np.diff(offsets) > 0, scores.argmax(axis=1), len(filters.languages)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": labels.take(label_indices),
                    "score": scores.max(1),
                }
            )

    return documents.select(doc_id(), text_or_empty()).mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )


def _collect_filter_slots(
    counts_df: DataFrame, lang_totals: dict[str, int], settings: FilterSettings
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each language's index and the slots set by its n-grams, collected to the driver as a bitmap."""
    lang_index_col = array_position(lit(list(lang_totals)), col("lang")).cast("int") - 1
    frequency = (
        col("n") / lit([float(total) for total in lang_totals.values()])[col("index")]
    )
    slot_bits = settings.slot_bits
    slots = [
        shiftright("gram", probe * slot_bits).bitwiseAND((1 << slot_bits) - 1)
        for probe in range(settings.probes)
    ]
    bitmap = (
        counts_df.withColumn("index", lang_index_col)
        .withColumn("share", frequency)
        .where(col("share") >= settings.min_share)
        .withColumn("greatest_share", F.max("share").over(Window.partitionBy("gram")))
        .where(col("share") >= col("greatest_share") * settings.min_relative_share)
        .select("index", explode(array(*slots)).alias("slot"))
        .groupBy("index", shiftright("slot", 6).alias("word"))
        .agg(bit_or(expr("shiftleft(1L, int(slot & 63))")).alias("bits"))
        .toArrow()
    )
    lang_indices, word_indices, word_bits = (
        bitmap[name].to_numpy() for name in ("index", "word", "bits")
    )
    for lang_index in range(len(lang_totals)):
        lang_mask = lang_indices == lang_index
        row_indices, bit_positions = np.nonzero(
            (word_bits[lang_mask, None] >> np.arange(64)) & 1
        )
        yield lang_index, word_indices[lang_mask][row_indices] * 64 + bit_positions


def _hash_ngrams(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all n-grams that contain a letter, and the per-text offsets into them.

    Letters are lowercased, all other characters are treated as spaces, and each text is padded with spaces.
    """
    padding = " " * (length - 1)
    padded_texts = [padding + text for text in texts.to_pylist()]
    code_points = np.frombuffer(
        ("".join(padded_texts) + padding).encode("utf-32-le"), "<u4"
    )
    lowercase_lookup = np.bincount(code_points, minlength=1).astype(np.uint64)
    distinct_code_points = np.flatnonzero(lowercase_lookup)
    lowercase_lookup[distinct_code_points] = [
        ord(char.lower()[0]) if char.isalpha() else 0
        for char in map(chr, distinct_code_points)
    ]
    normalized = lowercase_lookup[code_points]

    text_offsets = arrays.counts_to_offsets(
        np.array([len(text) for text in padded_texts], np.int64)
    )
    is_letter = normalized > 0
    n_windows = text_offsets[-1]
    has_letter = np.logical_or.reduce(
        [is_letter[shift : shift + n_windows] for shift in range(length)]
    )
    ngram_hashes = arrays.hash_windows(normalized, length)[:n_windows][has_letter]
    return ngram_hashes.view(np.int64), arrays.counts_to_offsets(
        arrays.segment_sum(has_letter, text_offsets)
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    pending_counts: dict[str, list[pa.Table]] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        while pending_counts:
            lang, tables = pending_counts.popitem()
            sums = (
                pa.concat_tables(tables)
                .group_by("gram", use_threads=False)
                .aggregate([("n", "sum")])
            )
            columns = {
                "lang": pa.repeat(lang, len(sums)),
                "gram": sums["gram"],
                "n": sums["n_sum"],
            }
            yield from pa.table(columns).to_batches()

    n_pending = 0
    for batch in arrays.split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        for lang in batch["lang"].unique():
            ngram_hashes, _ = _hash_ngrams(
                batch["text"].filter(pc.equal(batch["lang"], lang)), length
            )
            ngram_hashes, counts = np.unique(ngram_hashes, return_counts=True)
            pending_counts.setdefault(lang.as_py(), []).append(
                pa.table({"gram": ngram_hashes, "n": counts})
            )
            n_pending += len(ngram_hashes)
        if n_pending > _PENDING_COUNTS:
            n_pending = 0
            yield from flush()
    yield from flush()
