"""Parquet writer for tables and intermediate results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

# Trip keys are hex digests. Snappy can't compress them, while the fastest Zstandard level halves their size.
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Maximum open partition writers per task. Beyond this, the task falls back to sorting its remaining rows.
_MAX_CONCURRENT_WRITERS = 24

_running_writes: Counter[SparkSession] = Counter()
_lock = Lock()


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write the DataFrame to a new folder without first sorting by the partition columns."""
    with _enable_concurrent_writers(df.sparkSession) if partition_by else nullcontext():
        df.write.options(**_COMPRESSION_OPTIONS).parquet(
            path, partitionBy=list(partition_by)
        )


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers until the session's last active write finishes.

    Spark has no writer option for this, so it is set on the session. A user-configured value is left unchanged.
    """
    with _lock:
        if (
            owns_setting := bool(_running_writes[spark])
            or spark.conf.get(CONCURRENT_WRITERS_SETTING, None) is None
        ):
            spark.conf.set(CONCURRENT_WRITERS_SETTING, _MAX_CONCURRENT_WRITERS)
            _running_writes[spark] += 1
    try:
        yield
    finally:
        with _lock:
            if owns_setting:
                _running_writes[spark] -= 1
                if not _running_writes[spark]:
                    del _running_writes[spark]
                    spark.conf.unset(CONCURRENT_WRITERS_SETTING)
