"""Jobs that ingest files from the publisher's drop folder into the warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull

from meterhouse.functions.numbers import sum_money
from meterhouse.models import legacy
from meterhouse.models.conform import conform
from meterhouse.plans.build import run_concurrently
from meterhouse.sources.landing import read_parquet_deliveries, read_zone_lookup
from meterhouse.sources.raw import FLEETS, trip_table
from meterhouse.sources.schemas import LOAD_METADATA_COLUMNS
from meterhouse.sources.warehouse import Warehouse


def land_trips(
    spark: SparkSession,
    drop_dir: str,
    load_name: str,
    loaded_at: datetime,
    warehouse_dir: str | None = None,
    pattern: str = "{fleet}_tripdata_*.parquet",
) -> DataFrame:
    """Overwrite each fleet's bronze table from its source files and return control totals per file.

    ``{fleet}`` in ``drop_dir`` or ``pattern`` is a placeholder for the fleet name. The load ID is
    ``<load_name>_<fleet>``.
    """
    warehouse = Warehouse(spark, warehouse_dir)

    def read_fleet_files(fleet: str) -> DataFrame:
        fleet_dir, fleet_pattern = (
            template.replace("{fleet}", fleet) for template in (drop_dir, pattern)
        )
        return read_parquet_deliveries(
            spark, fleet_dir, fleet_pattern, f"{load_name}_{fleet}", loaded_at
        )

    # Resolve both fleets' files before writing, so that a missing delivery leaves both tables unchanged.
    source_dfs = {fleet: read_fleet_files(fleet) for fleet in FLEETS}
    bronze_dfs = run_concurrently(
        spark,
        lambda fleet: warehouse.write(f"bronze.{trip_table(fleet)}", source_dfs[fleet]),
        FLEETS,
    )
    return (
        conform(dict(zip(FLEETS, bronze_dfs)))
        .withColumnsRenamed(
            {column: column.lstrip("_") for column in LOAD_METADATA_COLUMNS}
        )
        .groupBy("service_type", "source_file", "load_id", "loaded_at")
        .agg(
            count("*").alias("row_count"),
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
            count_if(isnull("passenger_count")).alias("null_passenger_rows"),
            sum_money("total_amount").alias("total_amount"),
        )
    )


def land_zone_lookup(
    spark: SparkSession,
    drop_dir: str,
    load_name: str,
    loaded_at: datetime,
    warehouse_dir: str | None = None,
    pattern: str = "taxi_zone_lookup.csv",
) -> DataFrame:
    """Load the zone lookup through bronze, silver and gold, and return the gold zone dimension."""
    warehouse = Warehouse(spark, warehouse_dir)
    lookup = read_zone_lookup(spark, drop_dir, pattern, f"{load_name}_zones", loaded_at)
    bronze = warehouse.write("bronze.taxi_zone_lookup", lookup)
    silver = warehouse.write("silver.zones", legacy.build_silver_zones(bronze))
    return warehouse.write("gold.dim_zone", legacy.build_gold_zones(silver))
