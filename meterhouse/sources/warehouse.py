"""Warehouse storage, with one directory per layer and one Parquet table per model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from meterhouse.functions.clock import DateRange, day_of, month_start
from meterhouse.quality.rules import Rule, validate
from meterhouse.sources.files import Files
from meterhouse.sources.inline import create_inline_table
from meterhouse.sources.merged_table import MergedTable
from meterhouse.sources.scratch import create_scratch_dir


def repartition_by_day(rows: DataFrame, time_col: str) -> DataFrame:
    """Rebalance rows so that each task gets a few days, or part of a high-volume day.

    This keeps the file count low and lets single-day reads skip files using their statistics. It
    triggers a shuffle, so it is best applied before adding derived columns.
    """
    return (
        rows.withColumn("_day", day_of(time_col)).hint("rebalance", "_day").drop("_day")
    )


def apply_write_layout(
    rows: DataFrame, monthly_by: str | None
) -> tuple[DataFrame, Column | None]:
    """Return the rows to write and their partition expression.

    If ``monthly_by`` is set, rows are rebalanced by day and partitioned by that column's month.
    """
    if monthly_by is None:
        return rows, None
    return repartition_by_day(rows, monthly_by), month_start(monthly_by)


class Warehouse:
    """Manages tables named ``<layer>.<table>`` under ``root``.

    Without a root, tables are stored in a scratch directory for the lifetime of the application.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root or create_scratch_dir(spark, "warehouse")

    def path(self, name: str) -> str:
        """Return the storage path of a table."""
        layer, _, table = name.partition(".")
        if not (layer.isidentifier() and table.isidentifier()):
            raise ValueError(
                f"expected a table name like 'core.fct_trip', got {name!r}"
            )
        return f"{self.root}/{layer}/{table}"

    def write(
        self,
        name: str,
        rows: DataFrame,
        monthly_by: str | None = None,
        checks: Sequence[Rule] = (),
        is_arranged: bool = False,
    ) -> DataFrame:
        """Overwrite a table and read it back. If the write or a fatal check fails, the existing table is unchanged.

        For large fact tables, set ``monthly_by`` to the date or timestamp column to partition by. Set
        ``is_arranged`` to skip the shuffle when the rows are already clustered by day.
        """

        def audit(staged_table: MergedTable) -> None:
            validate(name, staged_table.read(), checks)

        table = self.merged(name)
        repartitioned_df, partition_col = apply_write_layout(rows, monthly_by)
        table.replace(
            rows if is_arranged else repartitioned_df, partition_col, audit=audit
        )
        return table.read()

    def check_apart(self, name: str, source_path: str) -> None:
        """Raise ``ValueError`` if writing the table would overwrite its own input."""
        fs = Files(self.spark)
        if fs.absolute(self.path(name)) == fs.absolute(source_path):
            raise ValueError(
                f"{name} would replace its own input; write to another warehouse"
            )

    def read(self, name: str, months: DateRange | None = None) -> DataFrame:
        """Read a table, optionally pruning monthly partitions that do not overlap ``months``."""
        table = self.merged(name)
        if months is None:
            return table.read()
        start = months.start.replace(day=1).isoformat()
        end = months.end.isoformat()
        return table.read(
            [
                part
                for part in table.parts
                if start <= part < end or not part[0].isdigit()
            ]
        )

    def merged(self, name: str) -> MergedTable:
        """Return the table as a ``MergedTable``, which supports incremental updates."""
        return MergedTable(self.spark, self.path(name))

    def tables(self) -> list[str]:
        """List the names of all stored tables."""
        fs = Files(self.spark)
        return [
            f"{layer}.{table}"
            for layer in fs.names(self.root, "[a-z]*")
            for table in fs.names(f"{self.root}/{layer}", "[a-z]*")
            if self.merged(f"{layer}.{table}").exists
        ]

    def row_counts(self) -> DataFrame:
        """Return the row count of each stored table."""
        counts = [(name, self.read(name).count()) for name in self.tables()]
        return create_inline_table(
            self.spark, counts, "table_name string, row_count bigint"
        )
