"""Key-based deduplication and upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from meterhouse.functions import ColumnOrName
from meterhouse.operators.joins import broadcast_if_small


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[ColumnOrName], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key in the given sort order.

    Spark also applies the limit before the shuffle, so even a heavily duplicated key shuffles one row
    per input task. The result stays partitioned and sorted by the keys, ready for a join on them.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        df.withColumn("_position", row_number).where("_position = 1").drop("_position")
    )


def upsert(
    existing: DataFrame,
    incoming: DataFrame,
    key: str,
    order: Sequence[str],
    keep_least: Sequence[str] = (),
    incoming_only: bool = False,
) -> DataFrame:
    """Upsert ``incoming`` into ``existing``. Both must be unique on ``key``.

    An incoming row replaces an existing one only if it sorts first by ``order``, nulls last, so the
    merge is idempotent. Columns in ``keep_least`` take the minimum of both rows' values. Columns
    missing from ``incoming`` are null in the incoming rows. With ``incoming_only``, keys absent from
    ``incoming`` are excluded, and a small ``existing`` table is broadcast to avoid a shuffle.
    """
    fields = [field for field in existing.schema if field.name != key]
    value_cols = [field.name for field in fields]
    incoming_cols = incoming.columns
    missing = {
        field.name: lit(None).cast(field.dataType)
        for field in fields
        if field.name not in incoming_cols
    }
    old, new = col("_old"), col("_new")

    def sort_key(struct_col: str) -> Column:
        parts = (
            f"isnull({struct_col}.{name}) AS no_{name}, {struct_col}.{name} AS {name}"
            for name in order
        )
        return expr(f"struct({', '.join(parts)})")

    least_exprs = {
        name: f"least(_old.{name}, _new.{name}) AS {name}" for name in keep_least
    }
    use_incoming = when(old.isNull() | new.isNull(), old.isNull()).otherwise(
        sort_key("_new") < sort_key("_old")
    )
    target = existing.select(key, struct(*value_cols).alias("_old"))
    source = incoming.withColumns(missing).select(
        key, struct(*value_cols).alias("_new")
    )
    joined = (
        source.join(broadcast_if_small(target), key, "left")
        if incoming_only
        else target.join(source, key, "full")
    )
    merged = joined.withColumn("_kept", when(use_incoming, new).otherwise(old))
    return merged.selectExpr(
        key, *(least_exprs.get(name, f"_kept.{name}") for name in value_cols)
    )
