"""Staging queries for the large source tables: unfiltered, with derived columns added."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterhouse.models import staging
from meterhouse.queries.inputs import Inputs


def stg_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every trip with all meter columns, plus duration and speed."""
    return staging.stage_trips(Inputs(spark, source_dir).trips())


def stg_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every shift with its effective end time, duration and odometer miles."""
    return staging.stage_shifts(Inputs(spark, source_dir)["driver_shift"])


def stg_status_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every status event with its arrival delay and occupancy classification."""
    return staging.stage_events(Inputs(spark, source_dir)["driver_status_event"])
