"""Intermediate results stored in the cluster's shared checkpoint directory, so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from meterhouse.sources.files import Files
from meterhouse.sources.parquet import write_parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="meterhouse-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a scratch directory under the checkpoint directory.

    It is deleted when the application or the enclosing ``short_lived`` block exits.
    """
    return Files(spark).create_temporary_folder(
        get_checkpoint_dir(spark), label, _cleanup.get()
    )


@contextmanager
def short_lived() -> Iterator[None]:
    """On exit, delete the scratch directories this thread created inside the block.

    Long-running streams need this to avoid accumulating scratch data.
    """
    with ExitStack() as stack:
        stack.callback(_cleanup.reset, _cleanup.set(stack))
        yield


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, to avoid recomputing it across multiple passes."""
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, label)}/rows"
    write_parquet(df, path)
    return spark.read.schema(df.schema).parquet(path)
