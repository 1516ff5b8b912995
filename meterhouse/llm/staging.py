"""Materialize an operator's intermediate results so that later phases don't depend on earlier shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterhouse.sources.scratch import create_scratch_dir

# Small row groups bound the writer's memory and let readers split the files.
_ROW_GROUP_BYTES = 8 * 1024 * 1024


def store(df: DataFrame, label: str) -> DataFrame:
    """Write a large DataFrame to the shared checkpoint directory, trigger shuffle file cleanup, and read it back."""
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, label)}/rows"
    df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
        path, compression="zstd"
    )
    # Spark cleans up a finished plan's shuffle files on JVM garbage collection, by default every 30 minutes.
    spark._jvm.System.gc()
    return spark.read.schema(df.schema).parquet(path)
