"""From raw documents to packed training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes the documents that the one before kept. All but the last return the columns that
they were given, whatever their names. A table without rows passes through every stage.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from meterhouse.llm.decontamination import drop_contaminated
from meterhouse.llm.host_quality import filter_quality_documents
from meterhouse.llm.jaccard_join import drop_near_duplicates
from meterhouse.llm.line_dedup import remove_repeated_chunks
from meterhouse.llm.packing import tokenize_and_split, pack_pieces
from meterhouse.llm.queries import END_OF_DOCUMENT, SEQUENCE_TOKENS, read_table
from meterhouse.llm.staging import store
from meterhouse.llm.subwords import Vocabulary
from meterhouse.session import create_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source whose documents mostly fail.

    Null and empty texts fail. A null source is never blocked. Duplicate rows get the same result.
    """
    return filter_quality_documents(docs, col("source"))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen chunks of lines, and drop documents left with no words as a result.

    Exact copies of a text, including duplicate rows, lose the same lines so that the next stage can still
    detect them. ``n_chars`` is recomputed for modified texts. Null and empty texts pass through unchanged.
    """
    cleaned_df = remove_repeated_chunks(
        docs.select("doc_id", "text", struct("*").alias("original")), copies_alike=True
    )
    is_changed = col("n_removed_lines") > 0
    row = col("original").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_changed, length).otherwise(col("original.n_chars"))
        )
    return (
        cleaned_df.where(~is_changed | col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group, and one copy of duplicate rows.

    Rows with no words or no id are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a question from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into 4096-token sequences. A null or empty text yields only the end token.

    Each piece includes its token ``ids``, so ``assemble_sequences`` needs no other input.
    """
    return pack_pieces(
        tokenize_and_split(docs, Vocabulary.load(), SEQUENCE_TOKENS, END_OF_DOCUMENT),
        SEQUENCE_TOKENS,
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("ngram_jaccard_join", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "--source", required=True, help="folder with the tables documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the packed pieces"
    )
    args = parser.parse_args()
    run_pipeline(create_session(), args.source).write.parquet(args.output)
