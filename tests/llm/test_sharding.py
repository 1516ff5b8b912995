"""Test that shards are balanced, sorted and contiguously numbered, even when one key holds a third of the rows."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from meterhouse.llm.queries import read_table, sharding
from meterhouse.llm.sharding import shard_by_bytes, write_shards
from tests.llm.made_up import EDGE_CASE_TEXTS, TextGenerator, make_documents, table


def size_in_bytes(text: str | None) -> int:
    return len((text or "").encode()) + 1


def assert_balanced_and_gapless(rows: list, shards: int) -> None:
    sizes, slots = Counter(), defaultdict(list)
    for row in rows:
        sizes[row.shard] += size_in_bytes(row.text)
        slots[row.shard].append(row.slot)
    mean = sum(sizes.values()) / shards
    tolerance = max(0.004 * mean, *(size_in_bytes(row.text) for row in rows))
    assert set(sizes) <= set(range(shards))
    assert all(abs(sizes[shard] - mean) <= tolerance for shard in range(shards))
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )


@pytest.mark.parametrize("shards", [1, 3, 16])
def test_splits_only_large_duplicate_groups(spark, shards):
    generator = TextGenerator()
    texts = [
        *[generator.text(10)] * 1000,
        *[generator.text(1 + n % 20) for n in range(1000)] * 2,
        generator.text(100),
    ]
    rows = shard_by_bytes(make_documents(spark, texts), shards).collect()
    assert sorted((row.doc_id, row.text) for row in rows) == list(enumerate(texts))
    assert_balanced_and_gapless(rows, shards)
    assert (
        len({(row.text, row.shard) for row in rows if row.text != texts[0]})
        == len(set(texts)) - 1
    )


def test_sorts_rows_by_given_key(spark):
    rows = [(doc_id, "x" * (doc_id % 50)) for doc_id in range(-300, 300)]
    documents = table(spark, [*rows, (None, None), (2**63 - 1, "last")])
    sharded = (
        shard_by_bytes(documents, 4, col("doc_id")).orderBy("shard", "slot").collect()
    )
    assert [row.doc_id for row in sharded] == [None, *range(-300, 300), 2**63 - 1]
    assert_balanced_and_gapless(sharded, 4)


def test_edge_case_and_duplicate_rows_get_unique_slots_and_keep_columns(spark):
    rows = [
        (i % 5, text, "old", i, "kept") for i, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    sharded = shard_by_bytes(
        table(spark, rows, "shard string, position int, `a.b` string"), 16
    )
    assert sharded.columns == ["doc_id", "text", "position", "a.b", "shard", "slot"]
    actual = sharded.collect()
    assert Counter(row[:4] for row in actual) == Counter(
        (*row[:2], *row[3:]) for row in rows
    )
    assert len({(row.shard, row.slot) for row in actual}) == len(rows)


def test_shards_round_trip_through_parquet(spark, tmp_path):
    sharded = shard_by_bytes(make_documents(spark, TextGenerator().lines(200)), 4)
    write_shards(sharded, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards")).select(sharded.columns)
    assert sorted(written.collect()) == sorted(sharded.collect())


def test_job_reports_sizes_and_checksums(spark, medium_dir):
    rows = (
        sharding(spark, medium_dir)
        .join(read_table(spark, medium_dir), "doc_id")
        .collect()
    )
    assert all(
        (row.size, row.text_crc32)
        == (size_in_bytes(row.text), zlib.crc32(row.text.encode()))
        for row in rows
    )
    assert_balanced_and_gapless(rows, 16)
