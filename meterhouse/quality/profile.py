"""Column profiling for arbitrary DataFrames."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    desc,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnull,
    least,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from meterhouse.functions.clock import format_timestamp_micros
from meterhouse.functions.numbers import (
    or_zero,
    safe_divide,
    round_two_decimals,
    format_two_decimals,
)
from meterhouse.operators.stacking import union_all
from meterhouse.sources.inline import create_inline_table

_FLOATING_TYPES = (DoubleType, FloatType)
_TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)

# 2^14 HyperLogLog registers give a distinct count error of about 0.8 percent.
_SKETCH_BITS = 14


def _quoted_column(name: str) -> Column:
    return col(f"`{name.replace('`', '``')}`")


def _value_counts(df: DataFrame) -> Iterator[tuple[DataType, DataFrame]]:
    """Yield each data type with a DataFrame of ``row_count`` by ``column_name`` and ``value``.

    Columns of the same type are unpivoted together, so each is read once and values keep their type.
    """
    indices_by_type = defaultdict(list)
    for index, field in enumerate(df.schema):
        indices_by_type[field.dataType].append(index)
    indexed_df = df.toDF(*map(str, range(len(df.columns))))
    column_name = get(lit(df.columns), col("place").cast("int")).alias("column_name")
    for data_type, indices in indices_by_type.items():
        counts = (
            indexed_df.unpivot([], list(map(str, indices)), "place", "value")
            .groupBy("place", "value")
            .count()
        )
        yield data_type, counts.select(
            column_name, "value", col("count").alias("row_count")
        )


def _format_min_max(value: Column, data_type: DataType, name: str) -> list[Column]:
    """Return numeric and text columns for a min or max value, populating the one that matches its type."""
    number = text = lit(None)
    if isinstance(data_type, NumericType):
        number = value
    else:
        text = (
            format_timestamp_micros(value)
            if isinstance(data_type, TimestampNTZType)
            else value
        )
    return [
        number.cast("double").alias(f"{name}_number"),
        text.cast("string").alias(f"{name}_text"),
    ]


def filter_and_select(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    where: Column | str | None = None,
) -> DataFrame:
    """Apply an optional row filter and an optional column selection."""
    filtered_df = df if where is None else df.where(where)
    return filtered_df.select(*map(_quoted_column, columns)) if columns else filtered_df


def profile_table(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    where: Column | str | None = None,
) -> DataFrame:
    """Return one row per column with its data type, null count, exact distinct count, min and max."""
    df = filter_and_select(df, columns, where)
    column_stats = union_all(
        counts.groupBy("column_name").agg(
            F.sum("row_count").alias("row_count"),
            F.sum(when(isnull("value"), col("row_count"))).alias("null_count"),
            count("value").alias("distinct_count"),
            *_format_min_max(F.min("value"), data_type, "min"),
            *_format_min_max(F.max("value"), data_type, "max"),
        )
        for data_type, counts in _value_counts(df)
    )
    return (
        create_inline_table(
            df.sparkSession, df.dtypes, "column_name string, data_type string"
        )
        .join(column_stats, "column_name", "left")
        .fillna(0, ["row_count", "null_count", "distinct_count"])
        .select(
            "column_name",
            "data_type",
            "row_count",
            "null_count",
            or_zero(100 * safe_divide("null_count", "row_count")).alias("null_pct"),
            "distinct_count",
            "min_number",
            "max_number",
            "min_text",
            "max_text",
        )
    )


def profile_table_approx(df: DataFrame) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count per column, shuffling only sketches."""
    # Hash the values first because HLL sketches support only a few types and ignore empty strings.
    hash_inputs = {
        f"hash{index}": _quoted_column(name) for index, name in enumerate(df.columns)
    }
    hashed_df = df.select(
        *(
            when(value.isNotNull(), xxhash64(value)).alias(name)
            for name, value in hash_inputs.items()
        )
    )

    def summarize_column(name: str, hash_column: str) -> Column:
        non_null_count = count(hash_column)
        distinct_estimate = hll_sketch_estimate(
            hll_sketch_agg(hash_column, _SKETCH_BITS)
        )
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - non_null_count).alias("null_count"),
            least(distinct_estimate, non_null_count).alias("distinct_estimate"),
        )

    return hashed_df.agg(
        array(*map(summarize_column, df.columns, hash_inputs)).alias("columns")
    ).select(inline("columns"))


def get_top_values(df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most frequent values per column, rounding floating-point values to two decimals.

    Date, timestamp and constant columns are skipped. Null counts as a value.
    """
    data_types = {field.name: field.dataType for field in df.schema}
    rounded_columns = {
        name: round_two_decimals(_quoted_column(name))
        for name, data_type in data_types.items()
        if isinstance(data_type, _FLOATING_TYPES)
    }
    prepared_df = df.withColumns(rounded_columns).drop(
        *(
            name
            for name, data_type in data_types.items()
            if isinstance(data_type, _TEMPORAL_TYPES)
        )
    )

    def format_value(data_type: DataType) -> Column:
        return (
            format_two_decimals("value")
            if isinstance(data_type, _FLOATING_TYPES)
            else col("value").cast("string")
        )

    empty_counts = create_inline_table(
        df.sparkSession, [], "column_name string, value string, row_count bigint"
    )
    counts = union_all(
        [
            empty_counts,
            *(
                type_counts.withColumn("value", format_value(data_type))
                for data_type, type_counts in _value_counts(prepared_df)
            ),
        ]
    )
    column_window = Window.partitionBy("column_name")
    rank = row_number().over(
        column_window.orderBy(desc("row_count"), asc_nulls_last("value"))
    )
    return (
        counts.select(
            "column_name",
            rank.alias("value_rank"),
            col("value").alias("value_text"),
            "row_count",
        )
        .where(col("value_rank") <= max(top_n, 2))
        .withColumn("_values", count("*").over(column_window))
        .where((col("_values") > 1) & (col("value_rank") <= top_n))
        .drop("_values")
        .withColumn("share_pct", 100 * safe_divide("row_count", lit(df.count())))
    )
