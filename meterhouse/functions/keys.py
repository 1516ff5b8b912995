"""Keys and labels that are deterministic across runs and query engines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    conv,
    greatest,
    length,
    lit,
    lpad,
    md5,
    substring,
)

from meterhouse.functions import ColumnOrName, as_column


def surrogate_key(*columns: ColumnOrName) -> Column:
    """Return the MD5 hash of the columns concatenated with ``|``. Nulls become empty strings to preserve position."""
    empty = lit("")
    return md5(
        concat_ws(
            "|",
            *(coalesce(as_column(column).cast("string"), empty) for column in columns),
        )
    )


def hash_bucket(text: ColumnOrName, num_buckets: int) -> Column:
    """Return a deterministic, zero-based bucket: the first 32 bits of the text's MD5 hash modulo ``num_buckets``."""
    return conv(substring(md5(text), 1, 8), 16, 10).cast("long") % num_buckets


def format_padded_id(prefix: str, number: ColumnOrName, min_digits: int) -> Column:
    """Concatenate the prefix and the number, zero-padded to at least ``min_digits`` and never truncated."""
    text = as_column(number).cast("string")
    return concat(lit(prefix), lpad(text, greatest(length(text), lit(min_digits)), "0"))
