"""Jobs that run each corpus operator on a directory of tables with production parameters.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``, ``source``) and ``benchmark`` (``item_id``,
``text``). Jobs return checksums instead of text and token ids, so their results are small
enough to store and compare between runs. Call the operators directly to get the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
)

from meterhouse.llm.decontamination import find_leaks
from meterhouse.llm.expressions import (
    doc_id,
    assign_fold,
    document_join_key,
    text_or_empty,
)
from meterhouse.llm.host_quality import evaluate_quality
from meterhouse.llm.jaccard_join import find_near_duplicate_groups
from meterhouse.llm.language_id import fit_language_filters, identify_languages
from meterhouse.llm.license_scan import find_licenses
from meterhouse.llm.line_dedup import remove_repeated_chunks
from meterhouse.llm.lm_scoring import score_documents
from meterhouse.llm.packing import tokenize_and_split, pack_pieces
from meterhouse.llm.sharding import document_size, shard_by_bytes
from meterhouse.llm.substring_dedup import remove_repeated_passages
from meterhouse.llm.subwords import Vocabulary
from meterhouse.sources.raw import RawTables

SHARDS = 16
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1


def read_table(
    spark: SparkSession, source_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``source_dir`` without enforcing a schema."""
    return spark.read.parquet(RawTables(spark, source_dir).path(table_name))


def language_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language, holding a third of the documents out of training to measure accuracy."""
    documents = read_table(spark, source_dir)
    is_held_out = assign_fold(3).eqNullSafe(1)
    predictions = identify_languages(
        documents, fit_language_filters(documents.where(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each document's quality metrics and filter result, using ``source`` as the host."""
    return evaluate_quality(read_table(spark, source_dir), col("source")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        array_join("failed_rules", ",").alias("failed_rules"),
        *("host", "host_failure_rate", "host_blocked"),
    )


def substring_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove repeated 35-word passages and return each document's word counts and a checksum of the remaining text."""
    deduplicated = remove_repeated_passages(read_table(spark, source_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the licenses detected in each document, sorted by name."""
    documents = read_table(spark, source_dir)
    licenses_by_doc = find_licenses(documents).groupBy(
        col("doc_id").alias("licensed_id")
    )
    licenses_by_doc = licenses_by_doc.agg(
        _concat_distinct("license").alias("licenses"),
        count("*").alias("n"),
        F.min("containment").alias("low"),
    )
    return (
        documents.select(doc_id())
        .join(licenses_by_doc, col("doc_id").eqNullSafe(col("licensed_id")), "left")
        .select(
            "doc_id",
            coalesce("n", lit(0)).alias("n_licenses"),
            "licenses",
            col("low").alias("containment"),
        )
    )


def sharding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 16 shards of roughly equal byte size."""
    return shard_by_bytes(
        read_table(spark, source_dir).select(doc_id(), text_or_empty()), SHARDS
    ).select(
        "doc_id",
        document_size().alias("size"),
        crc32(col("text").cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def lm_scoring(
    spark: SparkSession, source_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Compute each document's log probability under language models trained on 90% of the documents."""
    return score_documents(
        read_table(spark, source_dir),
        assign_fold(10) == 0,
        Vocabulary.load(tokenizer_path),
    )


def ngram_jaccard_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with at least 80% Jaccard similarity on five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, source_dir))


def benchmark_decontamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag documents that contain benchmark questions and list the matching items."""
    documents = read_table(spark, source_dir)
    leaks = (
        find_leaks(documents, read_table(spark, source_dir, "benchmark"))
        .groupBy("document")
        .agg(
            count("*").alias("n_items"),
            count_if("is_reparameterised").alias("n_reparameterised"),
            F.max("coverage").alias("coverage"),
            _concat_distinct("item_id").alias("item_ids"),
        )
    )
    return (
        documents.select(document_join_key().alias("document"))
        .join(leaks, "document", "left")
        .select(
            "document.doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            *leaks.columns[1:],
        )
        .fillna(0, ["n_items", "n_reparameterised", "coverage"])
    )


def line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove previously seen chunks and return each document's line counts and a checksum of the remaining text."""
    return remove_repeated_chunks(
        read_table(spark, source_dir).select(doc_id(), "text")
    ).select(
        "doc_id",
        "n_lines",
        "n_removed_lines",
        size("removed").cast("long").alias("n_removed_chunks"),
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def best_fit_packing(
    spark: SparkSession, source_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token sequences and return the position of each piece."""
    return build_packing_manifest(read_table(spark, source_dir), tokenizer_path)


def build_packing_manifest(
    documents: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize, split and pack documents, replacing each piece's token ids with a checksum."""
    pieces = tokenize_and_split(
        documents, Vocabulary.load(tokenizer_path), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _concat_distinct(column_name: str) -> Column:
    return array_join(sort_array(collect_set(column_name)).cast("array<string>"), ",")


JOBS = (
    language_id,
    quality_rules,
    substring_dedup,
    license_scan,
    sharding,
    lm_scoring,
    ngram_jaccard_join,
    benchmark_decontamination,
    line_dedup,
    best_fit_packing,
)
