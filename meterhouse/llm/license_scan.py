"""Detect license notices anywhere in a text using MinHash LSH and an exact containment check.

A notice is a small fraction of its document, so a whole-document signature would never match. Instead,
texts are split into short overlapping windows of shingles, and templates into pieces short enough that
each fits entirely within some window. This gives a lower bound on the Jaccard similarity of a piece and
its window, and the number of bands is chosen so that they collide at that bound. Each collision yields a
candidate template, which is verified by exactly matching its shingles against the window's context.

The template band keys are broadcast. Only the context around each collision is shuffled, not full texts.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    broadcast,
    col,
    collect_set,
    explode,
    get,
    greatest,
    least,
    lit,
    lower,
    min_by,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from meterhouse.llm.expressions import (
    doc_id,
    index_range,
    let,
    split_at_spaces,
    text_or_empty,
)
from meterhouse.llm.license_templates import TEMPLATES
from meterhouse.sources.inline import create_inline_table

# Limits the size of the broadcast index, which has one row per band for each template word.
MAX_TEMPLATE_WORDS = 100_000

_HASH_BITS = 31
_HASH_MASK = (1 << _HASH_BITS) - 1


@dataclass(frozen=True)
class BandSettings:
    """Windowing and LSH banding parameters.

    Attributes:
        shingle_words: Number of words per shingle, which is also the minimum template length.
        window: Number of shingles per text window.
        piece: Number of shingles per template piece. Windows overlap by ``piece - 1`` shingles.
        rows: Number of MinHash values per band. More rows require far more bands.
        miss_probability: Maximum acceptable probability that a piece shares no band with its window.
    """

    shingle_words: int = 3
    window: int = 8
    piece: int = 2
    rows: int = 1
    miss_probability: float = 0.001

    @property
    def stride(self) -> int:
        """Number of shingles between the starts of consecutive windows."""
        return self.window - self.piece + 1

    def bands(self, min_shingles: int) -> int:
        """Return the number of bands required when the shortest template has ``min_shingles`` shingles."""
        similarity = min(min_shingles, self.piece) / self.window
        return math.ceil(
            math.log(self.miss_probability) / math.log(1 - similarity**self.rows)
        )


def find_licenses(
    documents: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_containment: float = 0.8,
    settings: BandSettings = BandSettings(),
) -> DataFrame:
    """Return one row per document and detected license: ``doc_id``, ``license``, ``containment``, ``near_word``.

    Matching ignores case and punctuation. ``containment`` is the fraction of the best template's shingles
    found around the window starting at word ``near_word``; ties resolve to the earliest match. If a window
    matches several licenses, as happens with similar notices, only the highest-scoring matches are kept.

    Null texts, empty texts and texts without a license notice produce no rows. Rows with the same ID,
    including a null ID, are aggregated together. Other columns are ignored.
    """
    catalogue_df = _build_template_catalogue(
        documents.sparkSession, templates, settings
    )
    n_words = size("words")
    min_shingles, max_words, total_words = catalogue_df.agg(
        F.min(size("shingles")), F.max(n_words), F.sum(n_words)
    ).first()
    if not min_shingles or total_words > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"templates need {settings.shingle_words} words each, and {MAX_TEMPLATE_WORDS} at most in all"
        )
    n_bands = settings.bands(min_shingles)

    lsh_index_df = (
        _explode_band_keys(catalogue_df, settings.piece, 1, n_bands, settings)
        .groupBy("band_key")
        .agg(collect_set("template").alias("templates"))
    )
    context_start = greatest(col("start") - max_words, lit(0))
    context_words = F.slice(
        "words",
        context_start + 1,
        col("start") - context_start + settings.window + max_words,
    )
    tokenized_df = documents.select(doc_id(), _tokenize(text_or_empty()).alias("words"))
    candidates_df = (
        _explode_band_keys(
            tokenized_df, settings.window, settings.stride, n_bands, settings
        )
        .join(broadcast(lsh_index_df), "band_key")
        .select(
            "doc_id",
            "start",
            array_join(context_words, " ").alias("around"),
            "templates",
        )
        .select("doc_id", "start", "around", explode("templates").alias("template"))
        .distinct()
    )

    matched_shingles = array_intersect(
        _distinct_shingles(split("around", " "), settings), "shingles"
    )
    window_spec = Window.partitionBy("doc_id", "start", xxhash64("around"))
    return (
        candidates_df.join(broadcast(catalogue_df.drop("words")), "template")
        .withColumn("containment", size(matched_shingles) / size("shingles"))
        .where(col("containment") >= min_containment)
        .withColumn("best", F.max("containment").over(window_spec))
        .where(col("containment") == col("best"))
        .groupBy("doc_id", "license")
        .agg(
            F.max("containment").alias("containment"),
            min_by("start", struct(-col("best"), "start")).alias("near_word"),
        )
    )


def _build_template_catalogue(
    spark: SparkSession, templates: Mapping[str, Sequence[str]], settings: BandSettings
) -> DataFrame:
    license_texts = [
        (license_id, text) for license_id, texts in templates.items() for text in texts
    ]
    rows = [(template_id, *entry) for template_id, entry in enumerate(license_texts)]
    templates_df = create_inline_table(
        spark, rows, "template int, license string, text string"
    )
    words = _tokenize(col("text"))
    return templates_df.select(
        "template",
        "license",
        words.alias("words"),
        _distinct_shingles(words, settings).alias("shingles"),
    )


def _tokenize(text: Column) -> Column:
    return split_at_spaces(regexp_replace(lower(text), r"[^a-z \p{L}\p{N}]+", " "))


def _distinct_shingles(words: Column, settings: BandSettings) -> Column:
    def build_shingles(bound_words: Column) -> Column:
        starts = index_range(size(bound_words) - settings.shingle_words + 1)
        return transform(
            starts,
            lambda start: array_join(
                F.slice(bound_words, start + 1, settings.shingle_words), " "
            ),
        )

    return array_distinct(let(words, build_shingles))


def _explode_band_keys(
    df: DataFrame, length: int, stride: int, n_bands: int, settings: BandSettings
) -> DataFrame:
    """Explode to one row per band and ``length``-shingle window of ``words``, adding ``start`` and ``band_key``.

    Avoids higher-order functions so that codegen compiles windows and bands into two nested loops.
    """
    last_shingle = size("words") - settings.shingle_words
    start_limit = when(
        last_shingle >= 0, greatest(last_shingle + 1 - length + stride, lit(1))
    )

    def hash_shingle(offset: int) -> Column:
        # A window that extends past the end repeats the last shingle, which does not affect the MinHash.
        start = least(col("start") + offset, last_shingle)
        words = (
            get("words", start + word_offset)
            for word_offset in range(settings.shingle_words)
        )
        return xxhash64(*words).bitwiseAND(_HASH_MASK)

    shingle_hashes = {
        f"shingle_{offset}": hash_shingle(offset) for offset in range(length)
    }
    odd_multipliers = [
        xxhash64(lit(seed)).bitwiseAND(_HASH_MASK).bitwiseOR(1)
        for seed in range(n_bands * settings.rows)
    ]

    def compute_minhash(band_row: int) -> Column:
        multiplier = get(
            array(*odd_multipliers[band_row :: settings.rows]), col("band")
        )
        return least(
            lit(_HASH_MASK),
            *(
                (col(name) * multiplier).bitwiseAND(_HASH_MASK)
                for name in shingle_hashes
            ),
        )

    return (
        df.withColumn("start", explode(index_range(start_limit, stride)))
        .withColumns(shingle_hashes)
        .withColumn("band", explode(lit(list(range(n_bands)))))
        .select(
            *df.columns,
            "start",
            xxhash64("band", *map(compute_minhash, range(settings.rows))).alias(
                "band_key"
            ),
        )
    )
