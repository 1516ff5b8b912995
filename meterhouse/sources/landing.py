"""Ingest the publisher's files into the bronze layer, with values unchanged and load metadata added."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    lit,
    regexp_replace,
    replace,
    split_part,
    url_decode,
    when,
)

from meterhouse.functions.clock import timestamp_ntz_literal
from meterhouse.sources.files import Files

ZONE_LOOKUP_SCHEMA = (
    "LocationID bigint, Borough string, Zone string, service_zone string"
)

# Standard CSV with quotes escaped by doubling. An unquoted empty field is null and a quoted one is an empty string.
# No text, including "N/A", should be parsed as null, so nullValue is a sentinel that no file contains.
_CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "multiLine": True,
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": "\0null\0",
}


def _resolve_delivery_glob(spark: SparkSession, drop_dir: str, pattern: str) -> str:
    if not Files(spark).names(drop_dir, pattern):
        raise FileNotFoundError(f"no delivery in {drop_dir} matches {pattern}")
    return f"{drop_dir}/{pattern}"


def _delivery_name(spark: SparkSession, drop_dir: str) -> Column:
    """Return the name of each row's source directly under ``drop_dir``: a file or a folder of part files."""
    # Strip the optional host first, so that the path splits into just the scheme and the path components.
    path = regexp_replace("_metadata.file_path", "^([^/]*)//[^/]*", "$1")
    name = split_part(path, lit("/"), lit(Files(spark).depth(drop_dir) + 2))
    return when(
        name.contains("%"), url_decode(replace(name, lit("+"), lit("%2B")))
    ).otherwise(name)


def _with_load_metadata(
    df: DataFrame, drop_dir: str, load_id: str, loaded_at: datetime
) -> DataFrame:
    name = _delivery_name(df.sparkSession, drop_dir)
    return df.withColumns(
        {
            "_load_id": lit(load_id),
            "_source_file": name,
            "_loaded_at": timestamp_ntz_literal(loaded_at),
        }
    )


def read_parquet_deliveries(
    spark: SparkSession, drop_dir: str, pattern: str, load_id: str, loaded_at: datetime
) -> DataFrame:
    """Read the Parquet deliveries matching ``pattern``, merging their schemas and adding load metadata.

    Columns missing from a delivery are null in its rows. Raises ``FileNotFoundError`` if nothing matches.
    """
    df = spark.read.parquet(
        _resolve_delivery_glob(spark, drop_dir, pattern), mergeSchema=True
    )
    return _with_load_metadata(df, drop_dir, load_id, loaded_at)


def read_zone_lookup(
    spark: SparkSession, drop_dir: str, pattern: str, load_id: str, loaded_at: datetime
) -> DataFrame:
    """Read the zone lookup CSV and add load metadata. Fails on a header mismatch or malformed row."""
    df = spark.read.csv(
        _resolve_delivery_glob(spark, drop_dir, pattern),
        ZONE_LOOKUP_SCHEMA,
        **_CSV_OPTIONS,
    )
    return _with_load_metadata(df, drop_dir, load_id, loaded_at)
