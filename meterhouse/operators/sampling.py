"""Deterministic sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

_HASH_BUCKETS = 2**32


def bernoulli_sample(scan: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row of a Parquet scan with probability ``fraction``.

    Rows are selected by hashing the seed with their file and row index. Unlike ``DataFrame.sample``,
    the same files give the same sample on any cluster, regardless of partitioning.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must be between 0 and 1, got {fraction}")
    row_id_cols = ("_metadata.file_name", "_metadata.file_size", "_metadata.row_index")
    bucket = pmod(xxhash64(lit(seed), *row_id_cols), lit(_HASH_BUCKETS))
    return scan.where(bucket < fraction * _HASH_BUCKETS).select(*scan.columns)
