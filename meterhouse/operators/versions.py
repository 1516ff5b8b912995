"""Operators for versioned (SCD Type 2) master data.

A version is valid from ``valid_from_date`` (inclusive) to ``valid_to_date`` (exclusive). Master data
may be inconsistent: if several versions are valid or current, the latest start date takes precedence.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    collect_list,
    datediff,
    desc,
    explode,
    get,
    inline,
    lead,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from meterhouse.functions.clock import date_literal
from meterhouse.functions.keys import surrogate_key
from meterhouse.operators.dedup import deduplicate_by_key
from meterhouse.operators.joins import broadcast_if_small
from meterhouse.sources.lookups import OPEN_END_DATE

VALID_FROM = "valid_from_date"
VALID_TO = "valid_to_date"


def is_current() -> Column:
    """Return whether a version is open-ended."""
    return col(VALID_TO) == date_literal(OPEN_END_DATE)


def version_key(key: str) -> Column:
    """Build a version's surrogate key from its natural key and start date."""
    return surrogate_key(key, VALID_FROM)


def get_current_versions(versions: DataFrame, key: str) -> DataFrame:
    """Return the current version of each key that has one."""
    return deduplicate_by_key(versions.where(is_current()), [key], [desc(VALID_FROM)])


def build_timeline(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split versions into non-overlapping spans, each with the attributes valid during it.

    A key has at most one version per start date, so its history is bounded by the number of dates.
    """
    attributes = [
        name for name in versions.columns if name not in (*keys, VALID_FROM, VALID_TO)
    ]
    versions_desc = sort_array(
        collect_list(struct(VALID_FROM, VALID_TO, *attributes)), asc=False
    )
    history = col("history")
    change_dates = col("changes")

    def build_span(start: Column, index: Column) -> Column:
        valid_versions = F.filter(
            history,
            lambda version: (version[VALID_FROM] <= start)
            & (start < version[VALID_TO]),
        )
        end = get(change_dates, index + 1)
        return struct(
            start.alias(VALID_FROM),
            end.alias(VALID_TO),
            get(valid_versions, 0).alias("version"),
        )

    return (
        versions.groupBy(*keys)
        .agg(versions_desc.alias("history"))
        .withColumn(
            "changes", sort_array(array_union(history[VALID_FROM], history[VALID_TO]))
        )
        .select(*keys, inline(transform(change_dates, build_span)))
        .where(col("version").isNotNull())
        .select(
            *keys, VALID_FROM, VALID_TO, *(f"version.{name}" for name in attributes)
        )
    )


def join_as_of(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    date_col: str,
    how: str = "left",
) -> DataFrame:
    """Add the attributes of the version valid on each row's ``date_col``, without fan-out.

    The join keys must have the same names on both sides. An inner join drops rows with no valid version.
    """
    aliases = {name: f"_span_{name}" for name in (*keys, VALID_FROM, VALID_TO)}
    spans = build_timeline(versions, keys).withColumnsRenamed(aliases)
    join_condition = [
        *(col(key) == col(aliases[key]) for key in keys),
        col(date_col) >= col(aliases[VALID_FROM]),
        col(date_col) < col(aliases[VALID_TO]),
    ]
    return df.join(broadcast_if_small(spans), join_condition, how).drop(
        *aliases.values()
    )


def find_gaps_and_overlaps(versions: DataFrame, key: str) -> DataFrame:
    """Return the versions that overlap the key's next version or leave a gap before it."""
    next_start = lead(VALID_FROM).over(Window.partitionBy(key).orderBy(VALID_FROM))
    valid_to = col(VALID_TO)
    next_valid_from = col("next_from_date")
    return (
        versions.select(key, VALID_FROM, VALID_TO, next_start.alias("next_from_date"))
        .where(valid_to != next_valid_from)
        .withColumn(
            "problem", when(valid_to > next_valid_from, "overlap").otherwise("gap")
        )
        .withColumn(
            "span_days", F.abs(datediff(valid_to, next_valid_from)).cast("long")
        )
    )


def apply_scd2_changes(
    versions: DataFrame, updates: DataFrame, key: str, effective_date: date
) -> DataFrame:
    """Apply ``updates`` as SCD Type 2 changes and return all versions with a ``change`` column.

    If a key's current version differs from its row in ``updates``, that version is 'expired' on
    ``effective_date`` and a new one is 'added'; all other rows are 'kept'. Keys that already have
    a version starting on or after that date are unchanged, so the operation is idempotent.
    """
    attributes = [name for name in updates.columns if name != key]
    key_window = Window.partitionBy(key)
    change_date = date_literal(effective_date)
    change = col("change")
    should_expire = (
        (col(VALID_FROM) == F.max(when(is_current(), col(VALID_FROM))).over(key_window))
        & (F.max(VALID_FROM).over(key_window) < change_date)
        & (struct(*attributes) != col("_wanted"))
    )
    new_version = {
        VALID_FROM: change_date,
        "source_version": col("_next_version"),
        **{name: col("_wanted")[name] for name in attributes},
    }
    return (
        versions.join(
            updates.select(key, struct(*attributes).alias("_wanted")), key, "left"
        )
        .withColumn("_next_version", F.max("source_version").over(key_window) + 1)
        .withColumn(
            "_changes",
            when(should_expire, lit(["expired", "added"])).otherwise(lit(["kept"])),
        )
        .withColumn("change", explode("_changes"))
        .withColumns(
            {
                name: when(change == "added", new).otherwise(col(name))
                for name, new in new_version.items()
            }
        )
        .withColumn(
            VALID_TO, when(change == "expired", change_date).otherwise(col(VALID_TO))
        )
        .select(*versions.columns, "change")
    )
