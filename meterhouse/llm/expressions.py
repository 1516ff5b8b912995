"""Text and array column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)


def doc_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return ``text`` with nulls replaced by an empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def document_join_key() -> Column:
    """Build a join key from the id and text hash, so documents with null or duplicate ids differ by their text."""
    return struct(doc_id(), xxhash64(text_or_empty()).alias("text_hash"))


def assign_fold(n_folds: int) -> Column:
    """Return the zero-based fold: the CRC-32 of the id as a string, modulo ``n_folds``. Null if the id is null."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def split_at_spaces(text: Column) -> Column:
    """Split on spaces and drop empty tokens."""
    return array_remove(split(text, " "), "")


def tokenize_words(text: Column) -> Column:
    """Tokenize on ASCII whitespace. Splitting on a literal character is much faster than splitting on a regex."""
    return split_at_spaces(regexp_replace(text, r"[\x09-\x0D]", " "))


def index_range(stop: Column, step: int = 1) -> Column:
    """Return ``range(0, stop, step)`` as an array, empty if ``stop`` is not positive."""
    return when(stop > 0, sequence(lit(0), stop - 1, lit(step))).otherwise(
        array().cast("array<int>")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than per element inside a higher-order function."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]
