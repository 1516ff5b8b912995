"""Read the raw tables from the source systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterhouse.sources.files import Files
from meterhouse.sources.merged_table import MergedTable
from meterhouse.sources.schemas import RAW_SCHEMAS

# Fleet -> prefix of its pickup and dropoff timestamp columns.
TIME_PREFIXES = {"yellow": "tpep", "green": "lpep"}
FLEETS = tuple(TIME_PREFIXES)
# The operator's own cabs are all yellow.
DISPATCHED_FLEETS = ("yellow",)


def trip_table(fleet: str) -> str:
    """Return the name of a fleet's raw trip table."""
    return f"{fleet}_tripdata"


class RawTables:
    """Reader for raw tables, each stored as a Parquet file or folder named ``<table>.parquet`` or ``<table>``.

    ``source_dir`` may be a comma-separated list of folders; each table is read from the first that contains it.
    This lets a warehouse's bronze or sample layer override only the trip tables.
    """

    def __init__(self, spark: SparkSession, source_dir: str) -> None:
        self.spark = spark
        self.source_dir = str(source_dir)
        self._files = Files(spark)

    def path(self, name: str) -> str:
        """Resolve a table name to its path."""
        candidates = [
            f"{folder}/{name}{suffix}"
            for folder in self.source_dir.split(",")
            for suffix in (".parquet", "")
        ]
        return next(
            filter(self._files.exists, candidates), f"{self.source_dir}/{name}.parquet"
        )

    def version(self, name: str) -> str:
        """Return a fingerprint of the table's current files."""
        return self._files.signature(self.path(name))

    def __getitem__(self, name: str) -> DataFrame:
        path = self.path(name)
        if (
            path.endswith(".parquet")
            or not (table := MergedTable(self.spark, path)).exists
        ):
            return self.spark.read.schema(RAW_SCHEMAS[name]).parquet(path)
        return table.read().to(StructType.fromDDL(RAW_SCHEMAS[name]))
