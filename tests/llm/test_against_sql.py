"""Tests that jobs run through the CLI produce the same rows as their reference SQL queries."""

from __future__ import annotations

import duckdb
import pytest

from meterhouse.llm import __main__ as command_line
from meterhouse.llm import plain_sql
from tests.compare import assert_same_rows

REFERENCE_QUERIES = {
    "substring_dedup": plain_sql.SUBSTRING_DEDUP_SQL,
    "ngram_jaccard_join": plain_sql.NEAR_DUPLICATE_GROUPS_SQL,
}


@pytest.mark.parametrize("job", REFERENCE_QUERIES)
def test_cli_output_matches_reference_sql(
    spark, medium_dir, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(command_line, "create_session", lambda: spark)
    command_line.main([job, "--source", medium_dir, "--output", str(tmp_path / job)])
    conn = duckdb.connect()
    conn.read_parquet(f"{medium_dir}/documents.parquet").create_view("documents")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / job)),
        conn.sql(REFERENCE_QUERIES[job]).to_arrow_table(),
    )
