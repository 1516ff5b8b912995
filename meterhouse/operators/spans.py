"""Time span operators: containment range joins, sessionization and day coverage bitmasks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    dayofmonth,
    explode,
    expr,
    floor,
    getbit,
    greatest,
    last_day,
    least,
    lit,
    log,
    sequence,
    transform,
    xxhash64,
)

from meterhouse.functions.clock import (
    interval_literal,
    month_start,
    seconds_between,
    to_epoch_seconds,
)
from meterhouse.operators.joins import salted_join
from meterhouse.operators.stacking import union_all

# Each level of time bins is this many times wider than the one below.
_BIN_GROWTH_FACTOR = 64


def join_contained(
    inner: DataFrame,
    outer: DataFrame,
    key: str,
    inner_span: tuple[str, str],
    outer_span: tuple[str, str],
    bin_width: timedelta = timedelta(hours=4),
) -> DataFrame:
    """Join on ``key`` where the outer span starts no later and ends no earlier than the inner span.

    Spans may be reversed (end before start). Both inputs are read several times.
    """
    return (
        join_on_time_bins(inner, outer, key, inner_span, outer_span, bin_width)
        .where(col("_bin") == greatest("_long_first_bin", "_short_first_bin"))
        .where(
            (col(outer_span[0]) <= col(inner_span[0]))
            & (col(outer_span[1]) >= col(inner_span[1]))
        )
        .select(*inner.columns, *(name for name in outer.columns if name != key))
    )


def join_on_time_bins(
    inner: DataFrame,
    outer: DataFrame,
    key: str,
    inner_span: tuple[str, str],
    outer_span: tuple[str, str],
    bin_width: timedelta,
) -> DataFrame:
    """Return candidate pairs for a containment join: those sharing a time bin sized for the longer span.

    A span of years therefore produces no more rows than one of days. Short spans are replicated to wider
    bins only to match long spans, never each other. Skewed bins are distributed across tasks.
    """
    bin_seconds = bin_width.total_seconds()

    def bin_level(span: tuple[str, str]) -> Column:
        num_bins = greatest(F.abs(seconds_between(*span)) / bin_seconds, lit(1.0))
        return floor(log(float(_BIN_GROWTH_FACTOR), num_bins))

    def explode_bins(df: DataFrame, span: tuple[str, str], side: str) -> DataFrame:
        bounds = [
            floor(
                to_epoch_seconds(time)
                / (F.pow(lit(_BIN_GROWTH_FACTOR), "_level") * bin_seconds)
            )
            for time in span
        ]
        bins = sequence(least(*bounds), greatest(*bounds))
        return df.withColumns(
            {f"_{side}_first_bin": least(*bounds), "_bin": explode(bins)}
        )

    # Only a reversed span can be contained in a much shorter one.
    reversed_spans = inner.where(
        (col(inner_span[1]) < col(inner_span[0])) & (bin_level(inner_span) > 0)
    )
    levels_df = outer.select(lit(0), bin_level(outer_span)).union(
        reversed_spans.select(lit(1), bin_level(inner_span))
    )
    levels = {(0, 0), *map(tuple, levels_df.distinct().collect())}

    joins = []
    sides = [
        (outer, outer_span, inner, inner_span),
        (reversed_spans, inner_span, outer, outer_span),
    ]
    for min_level_gap, (long_df, long_span, short_df, short_span) in enumerate(sides):
        if probe_levels := sorted(
            level for side, level in levels if side == min_level_gap
        ):
            probe = short_df.withColumns(
                {
                    "_row": xxhash64(*short_df.columns),
                    "_level": explode(lit(probe_levels)),
                }
            )
            is_wide_enough = col("_level") >= bin_level(short_span) + min_level_gap
            probe = explode_bins(probe.where(is_wide_enough), short_span, "short")
            lookup = explode_bins(
                long_df.withColumn("_level", bin_level(long_span).cast("int")),
                long_span,
                "long",
            )
            joins.append(salted_join(probe, lookup, [key, "_level", "_bin"], "_row"))
    return union_all(joins)


def merge_into_sessions(
    spans: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    gap: timedelta,
    measures: Sequence[str],
) -> DataFrame:
    """Merge non-reversed spans at most ``gap`` apart into sessions, summing ``measures``.

    The result has the same shape as the input, so sessions can be merged with further spans or sessions.
    Spans that start in the same gap-wide bin always share a session and are pre-aggregated before the
    shuffle; the window then processes at most one row per bin, regardless of key skew.
    """
    agg_exprs = [
        F.min(start).alias(start),
        F.max(end).alias(end),
        *(F.sum(name).alias(name) for name in measures),
    ]
    time_bin = floor(to_epoch_seconds(start) / gap.total_seconds())
    window = Window.partitionBy(*keys).orderBy(start)
    previous_max_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy(*keys, time_bin.alias("_bin"))
        .agg(*agg_exprs)
        .withColumn("_opens", col(start) > previous_max_end + interval_literal(gap))
        .withColumn("_session", count_if("_opens").over(window))
        .groupBy(*keys, "_session")
        .agg(*agg_exprs)
        .drop("_session")
    )


def build_month_masks(
    df: DataFrame, start_date_col: str, num_days_col: str
) -> DataFrame:
    """Explode each date range into one row per ``month_start_date``, with a bitmask of the days covered.

    Bit 0 of ``day_mask`` represents the first day of the month. ``bit_or`` merges overlapping ranges
    in a regular aggregation, without sorting them or generating a row per day.
    """
    start_date = col(start_date_col)
    month = col("month_start_date")
    end_date = date_add(start_date, (col(num_days_col) - 1).cast("int"))
    start_bit = dayofmonth(greatest(start_date, month)) - 1
    stop_bit = dayofmonth(least(end_date, last_day(month)))
    months = sequence(
        month_start(start_date), month_start(end_date), expr("INTERVAL 1 MONTH")
    )
    return (
        df.where(col(num_days_col) > 0)
        .withColumn("month_start_date", explode(months))
        .withColumn("day_mask", (F.pow(2, stop_bit) - F.pow(2, start_bit)).cast("long"))
    )


def explode_day_masks(masks: DataFrame, date_col: str) -> DataFrame:
    """Return one row per day set in ``day_mask``, with its date in ``date_col``."""
    set_bits = F.filter(
        sequence(lit(0), lit(30)), lambda bit: getbit("day_mask", bit) == 1
    )
    return masks.withColumn(
        date_col,
        explode(transform(set_bits, lambda bit: date_add("month_start_date", bit))),
    )
