"""Column expressions for monetary amounts, rates and sums.

Amounts are doubles, and Spark's summation order is nondeterministic. Sums that are later
compared, ranked or used as divisors are therefore rounded to six decimal places, so that a fare
and its refund cancel to exactly zero.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    format_string,
    lit,
    rint,
    signum,
    try_divide,
    when,
)

from meterhouse.functions import ColumnOrName, as_column
from meterhouse.functions.clock import SECONDS_PER_HOUR

# Below this magnitude a double has ample precision for two decimal places, so the fast path is exact.
_FAST_ROUND_LIMIT = 1e11


def or_zero(value: ColumnOrName) -> Column:
    """Coalesce null to 0."""
    return coalesce(value, lit(0))


def add_up(*values: ColumnOrName) -> Column:
    """Sum columns row-wise, treating null as 0."""
    return reduce(add, map(or_zero, values))


def safe_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the quotient, or null if the divisor is 0 or null."""
    return try_divide(dividend, divisor)


def round_two_decimals(value: ColumnOrName) -> Column:
    """Round a source value half up to two decimal places, never returning negative zero.

    ``round`` allocates a decimal per row, so it is only used for near-ties and very large values.
    """
    value = as_column(value)
    scaled = value * 100
    nearest = rint(scaled)
    use_fast_path = (F.abs(scaled - nearest) < 0.49) & (
        F.abs(value) < _FAST_ROUND_LIMIT
    )
    return when(use_fast_path, nearest / 100).otherwise(F.round(value, 2)) + 0.0


def format_two_decimals(value: ColumnOrName) -> Column:
    """Format a source value with exactly two decimal places, rounding half up and never returning ``-0.00``."""
    value = as_column(value)
    hundredths = rint(value * 100)
    use_fast_path = (hundredths / 100 == value) & (F.abs(value) < _FAST_ROUND_LIMIT)
    exact_decimal = hundredths.cast("long").cast("decimal(14,0)") * expr("0.01BD")
    rounded_text = coalesce(
        value.try_cast("decimal(38,2)").cast("string"), format_string("%.2f", value)
    )
    return when(use_fast_path, exact_decimal.cast("string")).when(
        value.isNotNull(), rounded_text
    )


def remove_float_noise(amount: ColumnOrName) -> Column:
    """Round a computed amount to six decimal places to remove floating-point summation error."""
    return rint(as_column(amount) * 1e6) / 1e6 + 0.0


def round_to_cents(amount: ColumnOrName) -> Column:
    """Round a computed amount to six decimal places, then half up to cents."""
    amount = as_column(amount)
    tie_adjusted_micros = rint(amount * 1e6) + signum(amount) / 2
    return rint(tie_adjusted_micros / 1e4) / 100 + 0.0


def total(amount: ColumnOrName) -> Column:
    """Return the aggregate sum rounded to six decimal places, or null if there are no non-null values."""
    return remove_float_noise(F.sum(amount))


def sum_money(amount: ColumnOrName) -> Column:
    """Return the aggregate sum rounded to cents, or null if there are no non-null values."""
    return round_to_cents(F.sum(amount))


def seconds_to_hours(seconds: ColumnOrName) -> Column:
    """Convert seconds to hours."""
    return as_column(seconds) / SECONDS_PER_HOUR


def sum_hours(hours: ColumnOrName) -> Column:
    """Sum hours as their original whole seconds, so that totals match across aggregation levels."""
    return seconds_to_hours(F.sum(rint(as_column(hours) * SECONDS_PER_HOUR)))
