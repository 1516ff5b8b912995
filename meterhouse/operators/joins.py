"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from meterhouse.operators.ordered import build_ordered_groups
from meterhouse.sources.files import Files

BROADCAST_LIMIT_BYTES = 8 * 1024 * 1024


def is_broadcastable(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Return whether the DataFrame is file-backed and its input files are small enough to broadcast."""
    files = [unquote(uri) for uri in df.inputFiles()]
    return bool(files) and Files(df.sparkSession).fit_in(files, limit)


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Add a broadcast hint to master data if its input files are small.

    Otherwise return it unchanged for a shuffle join, where adaptive query execution (AQE) splits
    skewed partitions. Use only for DataFrames that aren't much larger than their input files.
    """
    return broadcast(df) if is_broadcastable(df, limit) else df


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join a lookup with few rows per key, distributing hot keys across tasks by ``row_id``.

    Unlike AQE skew handling, this also works if the lookup was just aggregated by the join keys.
    """
    return build_ordered_groups(df, keys, [row_id]).join_groups(lookup, how).rows
