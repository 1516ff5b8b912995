"""Deduplicate runs of lines by comparing overlapping chunks.

A chunk starts at every non-blank line and spans the minimum run length eligible for removal.
A duplicate passage is therefore fully covered by chunks contained within it, regardless of the
surrounding text. Chunks are first compared by hash, which avoids shuffling their text. Only chunks
with a duplicate hash are then compared byte by byte.

Both passes are aggregations that select the occurrences to keep, and chunks are never used as a join
key. Even a hot chunk shared by a third of all documents therefore shuffles only one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    get,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from meterhouse.llm.expressions import (
    document_join_key,
    index_range,
    let,
    text_or_empty,
)
from meterhouse.llm.staging import store
from meterhouse.operators.joins import salted_join

_ADDED_COLUMNS = ("n_lines", "n_removed_lines", "removed")


def remove_repeated_chunks(
    documents: DataFrame, *, min_lines: int = 2, copies_alike: bool = False
) -> DataFrame:
    """Remove runs of lines that also start earlier in the corpus, ordered by document ID and then line number.

    Lines are delimited by ``\\n``. Each duplicate run with at least ``min_lines`` non-blank lines is removed,
    including interior blank lines but not surrounding ones. The first occurrence of a non-blank line is
    always kept. With ``copies_alike``, documents with identical text all get the first one's result. They
    remain exact duplicates that a later step can drop, instead of becoming fragments that no longer match.

    Returns every input row with the updated ``text``, ``n_lines`` (before removal), ``n_removed_lines`` and
    ``removed`` (maximal half-open spans of line numbers). Existing columns with these names are replaced and
    all others are passed through. Text with no removed lines is unchanged, so nulls are preserved; text with
    all lines removed becomes empty. Null IDs sort first. Rows with the same ID and text are treated as one
    document and get the same result. Rows with the same ID but different text are ordered by text hash.
    """
    lines = split(text_or_empty(), "\n")
    keyed_df = documents.drop(*_ADDED_COLUMNS).select(
        document_join_key().alias("document"), struct("*").alias("row")
    )
    row_lines = split(col("row.text"), "\n")

    def chunk_lines(lines_col: Column) -> Column:
        return let(lines_col, lambda bound_lines: _build_chunks(bound_lines, min_lines))

    chunks_df = documents.select(
        document_join_key().alias("document"), inline(chunk_lines(lines))
    )
    unique_chunks_df = (
        chunks_df.groupBy(xxhash64("content"))
        .agg(count("*").alias("n"), F.min(struct("document", "start")).alias("only"))
        .where(col("n") == 1)
        .groupBy("only.document")
        .agg(collect_list("only.start").alias("kept_starts"))
    )
    candidates_df = keyed_df.join(unique_chunks_df, "document", "left").select(
        "document", inline(_duplicate_chunks(chunk_lines(row_lines)))
    )
    first_occurrences_df = (
        candidates_df.groupBy("content")
        .agg(F.min(struct("document", "start")).alias("first"))
        .select("first.document", array("first.start").alias("kept_starts"))
    )
    retained_chunks_df = store(
        unique_chunks_df.union(first_occurrences_df), "kept-chunks"
    )
    kept_starts = flatten(collect_list("kept_starts")).alias("kept_starts")
    if copies_alike:
        starts_by_text_df = retained_chunks_df.groupBy("document.text_hash").agg(
            kept_starts
        )
        joined_df = salted_join(
            keyed_df.select("document.*", "row"),
            starts_by_text_df,
            ["text_hash"],
            "doc_id",
            "left",
        )
    else:
        joined_df = keyed_df.join(
            retained_chunks_df.groupBy("document").agg(kept_starts), "document", "left"
        )

    removed_spans = let(_duplicate_chunks(chunk_lines(row_lines)), _merge_spans)
    removed_lines = flatten(
        transform("removed", lambda span: sequence(span["start"], span["end"] - 1))
    )
    deduplicated_text = let(
        row_lines, lambda bound_lines: _remove_lines(bound_lines, removed_lines)
    )
    text = when(size("removed") > 0, deduplicated_text).otherwise(col("row.text"))
    return (
        joined_df.select("row", coalesce(removed_spans, array()).alias("removed"))
        .select(
            col("row").withField("text", text).alias("row"),
            coalesce(array_size(row_lines), lit(0)).cast("long").alias("n_lines"),
            size(removed_lines).cast("long").alias("n_removed_lines"),
            "removed",
        )
        .select("row.*", *_ADDED_COLUMNS)
    )


def _build_chunks(lines: Column, min_lines: int) -> Column:
    """Return the ``start``, ``end`` and ``content`` of each sliding window of ``min_lines`` non-blank lines."""

    def build_all_chunks(nonblank_indices: Column) -> Column:
        def build_chunk(chunk_index: Column) -> Column:
            start = nonblank_indices[chunk_index]
            end = nonblank_indices[chunk_index + min_lines - 1] + 1
            content = array_join(F.slice(lines, start + 1, end - start), "\n")
            return struct(
                start.alias("start"), end.alias("end"), content.alias("content")
            )

        return transform(
            index_range(size(nonblank_indices) - min_lines + 1), build_chunk
        )

    return let(
        F.filter(
            index_range(size(lines)), lambda i: btrim(lines[i], lit(" \t\v\f\r")) != ""
        ),
        build_all_chunks,
    )


def _duplicate_chunks(chunks: Column) -> Column:
    """Return the chunks whose start is not in ``kept_starts``, preserving order."""

    def build_entry(start: Column, chunk_index: Column) -> Column:
        return struct(start.alias("start"), chunk_index.alias("n"))

    keep_markers = transform(
        coalesce("kept_starts", array()), lambda start: build_entry(start, lit(-1))
    )

    def select_duplicates(all_chunks: Column) -> Column:
        # Sorting places each keep marker immediately before its chunk, which avoids a search per chunk.
        chunk_entries = transform(all_chunks["start"], build_entry)

        def filter_unmarked(sorted_entries: Column) -> Column:
            def is_unmarked_chunk(entry: Column, i: Column) -> Column:
                return (entry["n"] >= 0) & ~entry["start"].eqNullSafe(
                    get(sorted_entries, i - 1)["start"]
                )

            return F.filter(sorted_entries, is_unmarked_chunk)

        return transform(
            let(sort_array(concat(keep_markers, chunk_entries)), filter_unmarked),
            lambda entry: all_chunks[entry["n"]],
        )

    return let(chunks, select_duplicates)


def _merge_spans(chunks: Column) -> Column:
    """Merge sorted chunks that overlap or are adjacent into spans with a ``start`` and ``end``."""
    start_chunks = F.filter(
        chunks, lambda chunk, i: (i == 0) | (get(chunks, i - 1)["end"] < chunk["start"])
    )
    end_chunks = F.filter(
        chunks,
        lambda chunk, i: (i == size(chunks) - 1)
        | (chunk["end"] < get(chunks, i + 1)["start"]),
    )
    return zip_with(
        start_chunks,
        end_chunks,
        lambda first, last: struct(
            first["start"].alias("start"), last["end"].alias("end")
        ),
    )


def _remove_lines(lines: Column, line_indices: Column) -> Column:
    return array_join(
        transform(
            array_except(index_range(size(lines)), line_indices), lambda i: lines[i]
        ),
        "\n",
    )
