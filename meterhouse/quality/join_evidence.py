"""Join profiling: match rates and fan-out, computed without running the join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from meterhouse.functions.numbers import or_zero, safe_divide


def profile_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_filter: Column | str | None = None,
) -> DataFrame:
    """Return one row of match counts and fan-out metrics for an equi-join of ``left`` and ``right``.

    The join itself is never run. Each side is counted per key and the counts are multiplied, so a
    many-to-many join on skewed keys costs no more to profile than any other. ``joined_rows`` is
    null if it overflows a bigint; ``row_multiplication`` remains correct in that case.
    """
    key_counts = (
        (left if left_filter is None else left.where(left_filter))
        .select(col(left_key).alias("key"), lit(True).alias("is_left"))
        .union(right.select(right_key, lit(False)))
        .groupBy("key")
        .agg(
            count_if("is_left").alias("lefts"),
            count_if(~col("is_left")).alias("rights"),
        )
    )
    left_count = col("lefts")
    right_count = col("rights")
    has_key = col("key").isNotNull()
    in_left = has_key & (left_count > 0)
    in_right = has_key & (right_count > 0)

    def sum_if(count: Column, condition: Column) -> Column:
        return or_zero(F.sum(when(condition, count)))

    left_rows = or_zero(F.sum(left_count))
    unmatched_rows = sum_if(left_count, ~in_right)
    joined_rows = sum_if(
        left_count.cast("decimal(18,0)") * right_count.cast("decimal(18,0)"), has_key
    )
    return key_counts.agg(
        left_rows.alias("left_rows"),
        sum_if(left_count, ~has_key).alias("left_null_keys"),
        count_if(in_left).alias("left_distinct_keys"),
        joined_rows.try_cast("bigint").alias("joined_rows"),
        sum_if(left_count, in_right).alias("matched_rows"),
        unmatched_rows.alias("unmatched_rows"),
        count_if(in_left & in_right).alias("distinct_keys_after"),
        or_zero(F.max(when(has_key, right_count))).alias("max_matches_per_key"),
        or_zero(F.sum(right_count)).alias("right_rows"),
        count_if(in_right).alias("right_distinct_keys"),
        or_zero(safe_divide(joined_rows.cast("double"), left_rows)).alias(
            "row_multiplication"
        ),
        or_zero(100 * safe_divide(unmatched_rows, left_rows)).alias("unmatched_pct"),
    )
