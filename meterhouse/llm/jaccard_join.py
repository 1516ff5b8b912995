"""Group near-duplicate documents using an exact Jaccard similarity join on word shingles.

1. Look up each shingle's document frequency and apply prefix filtering. Two similar sets must share one
   of their rarest shingles, so a document whose rarest shingles are all unique to it is pruned.
2. Link documents with identical sets by digest and keep one representative of each set.
3. For each rare shingle, select the most typical document containing it as the *pivot*, and assign all
   documents containing it to that pivot's *canopy*. Similar sets thus share a canopy, and each set is
   replicated once per pivot rather than once per shingle.
4. Partition canopies into slices of bounded size, replicating the pivot to each, and link the sets within
   each slice using the size-aware join in ``set_join``. It emits one edge per set and never enumerates pairs.
5. Join slices of the same canopy with each other, skipping those already known to be connected.
   A very large group of near duplicates is connected through its pivot, so its cost is linear in its size.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    struct,
    transform,
    when,
    xxhash64,
)

from meterhouse.llm import arrays
from meterhouse.llm.blocks import (
    BLOCK_BYTES,
    LookupResponse,
    Columns,
    LookupRequest,
    partition_into_blocks,
)
from meterhouse.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_star_edges,
)
from meterhouse.llm.expressions import doc_id, index_range, text_or_empty
from meterhouse.llm.set_join import Sets, cluster_similar_sets
from meterhouse.llm.staging import store
from meterhouse.operators.dedup import deduplicate_by_key
from meterhouse.operators.joins import salted_join
from meterhouse.sources.scratch import materialize

_SETS_SCHEMA = """
    doc_id long, n_shingles long, digest binary, oddness long, n_leading int, prefix array<long>, shared array<long>"""


@dataclass(frozen=True)
class JoinSettings:
    """Similarity and partitioning settings. The last three fields never affect the result.

    Attributes:
        percent: minimum Jaccard similarity (intersection over union) for two sets to link, as a percentage.
        slice_sets: approximate maximum number of sets per slice.
        slice_shingles: approximate maximum number of shingles per slice.
    """

    shingle_words: int = 5
    percent: int = 80
    slice_sets: int = 1000
    slice_shingles: int = 500_000
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("the similarity must be above 0 and at most 100 percent")


def find_near_duplicate_groups(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return each input row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Each document is represented by its distinct shingles after ASCII lowercasing; a text shorter than a
    shingle forms a single shingle. Shingles are compared by 64-bit hash, and the similarity threshold is
    inclusive. Null or blank texts have empty sets and are never linked. Rows with a null id are never
    linked either, and have a null component. Rows with the same id belong to the same component. Other
    columns are ignored.
    """
    blocks = partition_into_blocks(
        documents.select(doc_id(), text_or_empty()), settings.block_bytes
    ).consult(
        partial(_build_shingle_request, settings=settings),
        {"fingerprint": "int", "holders": "smallint"},
        _score_shingle_frequency,
        {"commonness": "tinyint"},
    )
    sets = store(
        blocks.finish(partial(_build_set_records, settings=settings), _SETS_SCHEMA),
        "shingle-sets",
    )
    candidates = sets.where(col("digest").isNotNull() & col("doc_id").isNotNull())
    representatives = materialize(
        candidates.groupBy("digest").agg(F.min("doc_id").alias("root")), "distinct-sets"
    )
    exact_edges = salted_join(
        candidates.select(col("doc_id").alias("node"), "digest"),
        representatives,
        ["digest"],
        "node",
    )
    distinct_sets = candidates.join(
        representatives.withColumnRenamed("root", "doc_id"),
        ["doc_id", "digest"],
        "semi",
    )

    members = _assign_canopies(distinct_sets, settings)
    edges = exact_edges.select("node", "root").union(
        _join_tiles(_build_single_slice_tiles(members), candidates, settings)
    )
    components = connected_components(edges)
    multi_slice_members = members.where(col("slices") > 1)
    if not multi_slice_members.isEmpty():
        components = connected_components(
            components.union(
                _join_tiles(
                    build_slice_pair_tiles(multi_slice_members, components),
                    candidates,
                    settings,
                )
            )
        )

    return sets.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).select("doc_id", "n_shingles", coalesce("root", "doc_id").alias("component_id"))


def drop_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the minimum id in each group and all rows with a null id, preserving all input columns.

    Ties on id are broken by keeping the row whose text sorts first.
    """
    groups = find_near_duplicate_groups(documents, settings)
    keyed_rows = documents.select(doc_id(), struct("*").alias("row"))
    duplicate_ids = groups.where(col("doc_id") != col("component_id")).select("doc_id")
    deduplicated = deduplicate_by_key(
        keyed_rows.where(col("doc_id").isNotNull()).join(
            duplicate_ids, "doc_id", "anti"
        ),
        ["doc_id"],
        ["row.text"],
    )
    return deduplicated.select("row.*").union(documents.where(col("doc_id").isNull()))


def _build_shingle_sets(
    documents: pa.RecordBatch, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's sorted distinct shingle hashes, each document's set as indices into them, and set offsets."""
    words, offsets = arrays.split_words(pc.ascii_lower(documents["text"]))
    n_words = np.diff(offsets)
    # Pad short texts so that all their words form a single shingle.
    padding = np.where(n_words > 0, np.maximum(shingle_words - n_words, 0), 0)
    hashes = np.insert(arrays.hash_words(words), np.repeat(offsets[1:], padding), 0)
    offsets = arrays.counts_to_offsets(n_words + padding)
    is_start = arrays.count_remaining_items(offsets) >= shingle_words
    keys, key_indices, _ = arrays.distinct(
        arrays.hash_windows(hashes, shingle_words)[is_start]
    )
    pairs = np.sort(
        arrays.parent_indices(offsets)[is_start].astype(np.int64) << 32 | key_indices
    )
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return (
        keys,
        pairs & 0xFFFFFFFF,
        np.searchsorted(pairs, np.arange(len(offsets)) << 32),
    )


def _build_shingle_request(
    documents: pa.RecordBatch, _: LookupResponse | None, settings: JoinSettings
) -> LookupRequest:
    keys, key_indices, _ = _build_shingle_sets(documents, settings.shingle_words)
    doc_counts = np.minimum(
        np.bincount(key_indices, minlength=len(keys)), np.iinfo(np.int16).max
    )
    return LookupRequest(
        keys,
        {"fingerprint": keys.astype(np.int32), "holders": doc_counts.astype(np.int16)},
    )


def _score_shingle_frequency(questions: Mapping[str, pa.Array]) -> Columns:
    """Return each shingle's log-scaled document frequency, which is 0 if it occurs in only one document.

    Fingerprint collisions inflate the frequency equally for every block, so they cause no false negatives.
    """
    _, shingle_indices, _ = arrays.distinct(questions["fingerprint"].to_numpy())
    doc_counts = np.bincount(shingle_indices, questions["holders"].to_numpy())
    return {
        "commonness": np.ceil(2 * np.log2(doc_counts)).astype(np.int8)[shingle_indices]
    }


def _build_set_records(
    documents: pa.RecordBatch, answers: LookupResponse, settings: JoinSettings
) -> pa.Table:
    """Build one record per set with its size and, if there are enough to link, its shared shingles, rarest first."""
    keys, key_indices, offsets = _build_shingle_sets(documents, settings.shingle_words)
    sizes = np.diff(offsets)
    frequency_scores = answers["commonness"][key_indices].astype(np.int64)
    n_shared = arrays.segment_sum(frequency_scores > 0, offsets)
    can_link = (sizes > 0) & (100 * n_shared >= settings.percent * sizes)

    is_included = (frequency_scores > 0) & np.repeat(can_link, sizes)
    doc_indices = arrays.parent_indices(offsets)[is_included].astype(np.int64)
    sort_keys = (
        doc_indices << 40
        | frequency_scores[is_included] << 32
        | key_indices[is_included]
    )
    sets = Sets(
        keys[np.sort(sort_keys) & 0xFFFFFFFF],
        arrays.counts_to_offsets(n_shared * can_link),
        sizes,
    )
    elements = sets.elements.view(np.int64)
    prefix_lengths = sets.prefix_lengths(settings.percent, 1)
    in_prefix = arrays.local_positions(sets.offsets) < np.repeat(
        prefix_lengths, np.diff(sets.offsets)
    )

    hash_sums = [
        arrays.segment_sum(hashes.view(np.int64)[key_indices], offsets)
        for hashes in (keys, arrays.mix64(keys.copy()))
    ]
    digests = arrays.to_binary(
        np.stack(hash_sums, axis=1).ravel(), 2 * np.arange(len(offsets))
    )
    typicality = (
        2**15 * arrays.segment_sum(frequency_scores, offsets) // np.maximum(sizes, 1)
    )
    # The smaller of two similar sets has at least this overlap, so one of its first n_leading shingles is in both.
    overlap_if_smaller = -(-2 * settings.percent * sizes // (100 + settings.percent))
    return pa.table(
        {
            "doc_id": documents["doc_id"],
            "n_shingles": sizes,
            "digest": pc.if_else(can_link, digests, None),
            "oddness": -typicality << 40 | hash_sums[0] & (2**40 - 1),
            "n_leading": (n_shared - overlap_if_smaller + 1).astype(np.int32),
            "prefix": arrays.to_lists(
                elements[in_prefix], arrays.counts_to_offsets(prefix_lengths)
            ),
            "shared": arrays.to_lists(elements, sets.offsets),
        }
    )


def _assign_canopies(distinct_sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each canopy member's id and ``load`` (fraction of a slice), with its canopy's ``pivot`` and ``slices`` count."""
    prefixes = materialize(
        distinct_sets.select("doc_id", "n_shingles", "oddness", "n_leading", "prefix"),
        "prefixes",
    )
    postings = prefixes.select("*", posexplode("prefix").alias("place", "shingle"))
    pivots = (
        postings.groupBy("shingle")
        .agg(
            min_by("doc_id", "oddness").alias("pivot"),
            ((count("*") > 1) & bool_or(col("place") < col("n_leading"))).alias(
                "can_link"
            ),
        )
        .where("can_link")
        .select("shingle", "pivot")
    )
    load = greatest(
        F.max("n_shingles") / settings.slice_shingles, lit(1 / settings.slice_sets)
    )
    members = store(
        salted_join(
            postings.select("shingle", "doc_id", "n_shingles"),
            pivots,
            ["shingle"],
            "doc_id",
        )
        .groupBy("pivot", "doc_id")
        .agg(least(load, lit(0.5)).cast("decimal(10, 9)").alias("load")),
        "canopy-members",
    )
    slice_counts = members.groupBy("pivot").agg(
        ceil(F.sum("load")).cast("int").alias("slices")
    )
    return materialize(
        salted_join(members, slice_counts, ["pivot"], "doc_id"), "canopies"
    )


def _hash_to_slice(n_slices: Column | str) -> Column:
    return pmod(xxhash64("doc_id"), n_slices).cast("int")


def _build_single_slice_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per slice, replicating the pivot to every slice of its canopy."""
    is_pivot = col("doc_id") == col("pivot")
    slice_ids = when(is_pivot, index_range(col("slices"))).otherwise(
        array(_hash_to_slice("slices"))
    )
    return members.select(
        "pivot", explode(slice_ids).alias("low"), "doc_id"
    ).withColumn("high", col("low"))


def build_slice_pair_tiles(members: DataFrame, components: DataFrame) -> DataFrame:
    """Build tiles that cover every pair of canopy members not yet connected.

    A component that fills more than half a slice gets dedicated slices, which are not paired with each other.
    All other members share the remaining slices.
    """
    roots = members.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    roots = materialize(
        roots.select(
            "pivot", "doc_id", "load", coalesce("root", "doc_id").alias("root")
        ),
        "roots",
    )
    component_loads = roots.groupBy("pivot", "root").agg(F.sum("load").alias("load"))
    partition_key = when(col("load") > 0.5, col("root").cast("string")).otherwise(
        "mixed"
    )
    component_loads = component_loads.withColumn("part", partition_key)
    by_canopy = Window.partitionBy("pivot")
    partitions = (
        component_loads.groupBy("pivot", "part")
        .agg(ceil(F.sum("load")).cast("int").alias("slices"))
        .withColumn("end", F.sum("slices").over(by_canopy.orderBy("part")).cast("int"))
        .withColumn("all_slices", F.sum("slices").over(by_canopy).cast("int"))
    )
    assignments = materialize(
        salted_join(roots, component_loads.drop("load"), ["pivot", "root"], "doc_id"),
        "canopy-parts",
    )
    start = col("end") - col("slices")
    end = col("end")
    other_partition_slices = concat(
        index_range(start),
        transform(index_range(col("all_slices") - end), lambda i: end + i),
    )
    paired_slices = when(
        col("part") == "mixed", index_range(col("all_slices"))
    ).otherwise(other_partition_slices)
    return (
        salted_join(assignments, partitions, ["pivot", "part"], "doc_id")
        .select(
            "pivot",
            "doc_id",
            (start + _hash_to_slice("slices")).alias("own"),
            explode(paired_slices).alias("other"),
        )
        .select(
            "pivot",
            least("own", "other").alias("low"),
            greatest("own", "other").alias("high"),
            "doc_id",
        )
    )


def _join_tiles(tiles: DataFrame, sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Run the similarity join within each tile and return edges connecting the similar sets."""
    percent = settings.percent

    def join_tile(tile: pa.Table) -> pa.Table:
        shared_shingles = tile["shared"].combine_chunks()
        offsets = arrays.counts_to_offsets(shared_shingles.value_lengths().to_numpy())
        tile_sets = Sets(
            shared_shingles.flatten().to_numpy().view(np.uint64),
            offsets,
            tile["n_shingles"].to_numpy(),
        )
        return build_star_edges(
            tile["doc_id"].to_numpy(), cluster_similar_sets(tile_sets, percent)
        )

    tile_rows = tiles.join(sets.select("doc_id", "n_shingles", "shared"), "doc_id")
    return tile_rows.groupBy("pivot", "low", "high").applyInArrow(
        lambda tile: join_tile(tile.sort_by("doc_id")), EDGE_SCHEMA
    )
