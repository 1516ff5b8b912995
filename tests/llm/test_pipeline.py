"""Each pipeline stage produces the expected output, and all jobs and stages handle edge-case inputs."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import crc32, length, lit

import corpus_pipeline
from meterhouse.llm import queries
from meterhouse.llm.packing import assemble_sequences
from meterhouse.llm.subwords import Vocabulary
from meterhouse.sources.inline import create_inline_table
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    make_documents,
    table,
)

NATIVE_JOBS = (
    queries.quality_rules,
    queries.license_scan,
    queries.benchmark_decontamination,
    queries.line_dedup,
)

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = "row document block host kept n_words words start length ids position removed n_lines original root".split()

# Synthetic benchmark question.
QUESTION = TextGenerator(99).text(30)


def write_corpus(
    spark, output_dir: Path, rows: list[tuple], extra_columns: list[str] = ()
) -> str:
    documents = table(spark, rows, "lang string, source string").withColumn(
        "n_chars", length("text").cast("long")
    )
    documents = documents.withColumns({name: lit(name) for name in extra_columns})
    documents.write.parquet(str(output_dir / "documents.parquet"))
    create_inline_table(
        spark, [(1, QUESTION)], "item_id long, text string"
    ).write.parquet(str(output_dir / "benchmark.parquet"))
    return str(output_dir)


def make_edge_case_rows() -> list[tuple]:
    prose = "\n".join(TextGenerator().lines(20))
    rows = [(doc_id, text, "en", "a") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows_with_nulls = (
        (2**62, prose, None, None),
        (None, prose, "de", "b"),
        (None, None, None, None),
    )
    return [*rows, *[(-5, prose, "de", "b")] * 2, *rows_with_nulls]


def run_in_parallel(function, cases) -> list:
    """Run the cases in a thread pool, since each is too small to keep Spark busy."""
    with ThreadPoolExecutor(5) as pool:
        return list(pool.map(function, cases))


def test_each_stage_drops_expected_documents_and_keeps_clean_ones(spark, tmp_path):
    generator = TextGenerator()
    footer = generator.lines(30)
    paragraph = generator.text(300)
    texts = {
        1: "\n".join(generator.lines(10) + footer),
        2: "\n".join(generator.lines(10) + footer),
        3: paragraph,
        4: paragraph,
        5: generator.edited(paragraph, 2),
        6: "too short",
        7: f"{generator.text(100)} {QUESTION} {generator.text(100)}",
        **{doc_id: "\n".join(generator.lines(12)) for doc_id in range(10, 30)},
    }
    texts[30] = texts[29]
    source = write_corpus(
        spark, tmp_path, [(doc_id, text, "en", "a") for doc_id, text in texts.items()]
    )
    docs = queries.read_table(spark, source)
    previous_ids = set(texts)
    dropped_ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, source).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        output_rows = collect_by_id(docs)
        dropped_ids.append(previous_ids - set(output_rows))
        previous_ids = set(output_rows)
    assert dropped_ids == [{6}, set(), {4, 5, 30}, {7}]
    assert {
        doc_id for doc_id, row in output_rows.items() if row["text"] != texts[doc_id]
    } == {2}
    assert all(row["n_chars"] == len(row["text"]) for row in output_rows.values())
    manifest = queries.build_packing_manifest(docs)
    packed = corpus_pipeline.run_pipeline(spark, source).withColumn(
        "ids_crc32", crc32("ids")
    )
    assert sorted(packed.select(manifest.columns).collect()) == sorted(
        manifest.collect()
    )


def test_pack_stage_preserves_all_tokens(spark, tmp_path):
    texts = [TextGenerator().text(count) for count in (3, 200, 5000)]
    ids, offsets = Vocabulary.load().encoder.encode_texts(pa.array(texts))
    packed = corpus_pipeline.pack(spark, make_documents(spark, texts), str(tmp_path))
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed).collect()
    }
    unpacked = [[] for _ in texts]
    for row in packed.orderBy("piece").collect():
        unpacked[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    assert unpacked == [
        [*token_ids, queries.END_OF_DOCUMENT]
        for token_ids in np.split(ids, offsets[1:-1])
    ]


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None, None, None)], make_edge_case_rows()],
    ids=["empty", "null", "odd"],
)
def test_jobs_return_a_result_for_every_input_row(spark, tmp_path, rows):
    source = write_corpus(spark, tmp_path, rows, CONFLICTING_COLUMNS)

    def collect_doc_ids(job) -> list[str]:
        result = job(spark, source)
        result = result.where("piece = 0") if "piece" in result.columns else result
        return sorted(str(row.doc_id) for row in result.collect())

    assert run_in_parallel(collect_doc_ids, queries.JOBS) == [
        sorted(str(row[0]) for row in rows)
    ] * len(queries.JOBS)


@pytest.mark.parametrize(
    ("rows", "counts"),
    [([], [0, 0, 0, 0]), (make_edge_case_rows(), [4, 14, 12, 14])],
    ids=["empty", "odd"],
)
def test_stages_preserve_columns_with_conflicting_names(spark, tmp_path, rows, counts):
    source = write_corpus(spark, tmp_path, rows, CONFLICTING_COLUMNS)
    docs = queries.read_table(spark, source)

    def validate_and_count(stage) -> int:
        result = stage(spark, docs, source)
        assert result.dtypes == docs.dtypes
        output_rows = result.collect()
        assert all(
            row[name] == name for row in output_rows for name in CONFLICTING_COLUMNS
        )
        return len(output_rows)

    assert (
        run_in_parallel(
            validate_and_count, [stage for _, stage in corpus_pipeline.STAGES[:-1]]
        )
        == counts
    )


def drop_every_other_shuffle_output(spark) -> int:
    """Unregister every other shuffle map output to simulate executor loss, and return the number removed."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()
    n_removed = 0
    shuffles = tracker.shuffleStatuses().valuesIterator()
    while shuffles.hasNext():
        shuffle = shuffles.next()
        n_outputs = shuffle.numAvailableMapOutputs()
        for map_index in range(0, n_outputs, 2):
            shuffle.removeMapOutput(map_index, block_manager_id)
        n_removed += n_outputs - shuffle.numAvailableMapOutputs()
    return n_removed


def test_jobs_return_same_rows_after_partial_shuffle_loss(spark, tmp_path):
    generator = TextGenerator()
    footer = "\n".join([*generator.lines(12), QUESTION])
    texts = ["\n".join(generator.lines(200) + [footer] * (i % 2)) for i in range(100)]
    source = write_corpus(
        spark, tmp_path, [(n, texts[n % 100], "en", f"host{n % 3}") for n in range(120)]
    )
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

    def collect_sorted(result) -> list:
        return sorted(result.collect())

    results = run_in_parallel(lambda job: job(session, source), queries.JOBS)
    expected = run_in_parallel(collect_sorted, results)
    assert drop_every_other_shuffle_output(spark) > 0
    assert run_in_parallel(collect_sorted, results) == expected


@pytest.mark.parametrize("job", NATIVE_JOBS)
def test_native_jobs_avoid_python_udfs_and_nested_loop_joins(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan
        for operator in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )
