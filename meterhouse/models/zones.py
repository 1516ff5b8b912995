"""Zone models: the versioned dimension, points of interest (POIs), and as-of and current lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_set,
    count,
    element_at,
    lit,
    sort_array,
)

from meterhouse.functions import ColumnOrName
from meterhouse.functions import trips as trip
from meterhouse.functions.clock import DateRange
from meterhouse.functions.numbers import or_zero, safe_divide, total
from meterhouse.operators.joins import broadcast_if_small
from meterhouse.operators.ranking import by_score, with_tile
from meterhouse.operators.versions import (
    VALID_FROM,
    VALID_TO,
    get_current_versions,
    is_current,
    join_as_of,
    version_key,
)
from meterhouse.sources.lookups import DEMAND_TIERS, UNRESOLVED_BOROUGHS

# Source attributes stored in the dimension for ad hoc queries; no report reads them.
ZONE_DETAIL_COLUMNS = (
    "service_zone",
    "centroid_lat",
    "centroid_lon",
    "area_sq_mi",
    "resident_population",
)


def is_unresolved(borough_col: str = "borough_name") -> Column:
    """Flag placeholder zones, which match in joins and would distort borough totals."""
    return col(borough_col).isin(*UNRESOLVED_BOROUGHS).alias("is_unresolved_zone")


def zone_name() -> Column:
    """Alias the master's ``zone_label`` to the column name used in reports."""
    return col("zone_label").alias("zone_name")


def with_zone_as_of(
    df: DataFrame,
    zone_master: DataFrame,
    *attributes: ColumnOrName,
    zone: str = "pickup_location_id",
    day: str = "pickup_date",
    how: str = "inner",
) -> DataFrame:
    """Add attributes from the version of each row's ``zone`` that was valid on its ``day``."""
    versions = zone_master.select(
        col("location_id").alias(zone), VALID_FROM, VALID_TO, *attributes
    )
    return join_as_of(df, versions, [zone], day, how)


def with_current_zone(
    df: DataFrame,
    zone_master: DataFrame,
    *attributes: ColumnOrName,
    zone: str,
    how: str = "inner",
) -> DataFrame:
    """Add attributes from the current version of each row's ``zone``."""
    current = get_current_versions(zone_master, "location_id").select(
        col("location_id").alias("_zone"), *attributes
    )
    return df.join(broadcast_if_small(current), col(zone) == col("_zone"), how).drop(
        "_zone"
    )


def _with_poi_rollup(zones: DataFrame, zone_poi: DataFrame) -> DataFrame:
    """Add POI metrics to each zone, aggregating before the join to avoid fan-out."""
    poi_rollup = zone_poi.groupBy("location_id").agg(
        count("*").alias("poi_count"),
        F.sum("demand_weight").alias("poi_demand_weight"),
        bool_or(col("poi_category") == "AIRPORT").alias("has_airport_poi"),
        array_join(sort_array(collect_set("poi_category")), ",").alias(
            "poi_categories"
        ),
    )
    poi_defaults = {"poi_count": 0, "poi_demand_weight": 0, "has_airport_poi": False}
    return zones.join(poi_rollup, "location_id", "left").fillna(poi_defaults)


def build_zone_dimension(zone_master: DataFrame, zone_poi: DataFrame) -> DataFrame:
    """Build the zone dimension, with one row and surrogate key per zone version."""
    return _with_poi_rollup(zone_master, zone_poi).select(
        version_key("location_id").alias("zone_key"),
        col("location_id").alias("zone_natural_key"),
        col("source_version").alias("zone_version"),
        VALID_FROM,
        VALID_TO,
        is_current().alias("is_current_version"),
        zone_name(),
        "borough_name",
        "reporting_region",
        "zone_class",
        "demand_tier",
        "is_airport_zone",
        "is_congestion_zone",
        is_unresolved(),
        "poi_count",
        "poi_categories",
        *ZONE_DETAIL_COLUMNS,
    )


def dimension_to_master(dimension: DataFrame) -> DataFrame:
    """Convert the stored dimension to the master schema that the other models expect."""
    renames = {
        "zone_natural_key": "location_id",
        "zone_version": "source_version",
        "zone_name": "zone_label",
    }
    derived_cols = (
        "zone_key",
        "is_current_version",
        "is_unresolved_zone",
        "poi_count",
        "poi_categories",
    )
    return dimension.drop(*derived_cols).withColumnsRenamed(renames)


def get_current_zone_attributes(
    zone_master: DataFrame, zone_poi: DataFrame
) -> DataFrame:
    """Return the current attributes and POI metrics of each zone."""
    return _with_poi_rollup(
        get_current_versions(zone_master, "location_id"), zone_poi
    ).select(
        "location_id",
        zone_name(),
        "borough_name",
        "reporting_region",
        "zone_class",
        "demand_tier",
        "is_airport_zone",
        is_unresolved(),
        "poi_count",
        "poi_demand_weight",
        "has_airport_poi",
        "poi_categories",
    )


def build_poi_bridge(zone_poi: DataFrame) -> DataFrame:
    """Build the zone-to-POI bridge table, with allocation factors to prevent double counting."""
    zone_weights = zone_poi.groupBy("location_id").agg(
        F.sum("demand_weight").alias("zone_weight")
    )
    return zone_poi.join(zone_weights, "location_id").select(
        "poi_id",
        col("location_id").alias("zone_natural_key"),
        "poi_category",
        "demand_weight",
        safe_divide("demand_weight", "zone_weight").alias("allocation_factor"),
    )


def allocate_poi_revenue(
    bridge: DataFrame, trips: DataFrame, window: DateRange
) -> DataFrame:
    """Allocate each zone's billable trips and revenue across its POIs."""
    zone_totals = (
        trips.where(window.holds_time("pickup_datetime") & trip.is_billable())
        .groupBy(col("pickup_location_id").alias("zone_natural_key"))
        .agg(count("*").alias("trips"), total("total_amount").alias("revenue"))
    )
    return bridge.join(zone_totals, "zone_natural_key", "left").select(
        *bridge.columns,
        *(
            (or_zero(name) * col("allocation_factor")).alias(f"allocated_{name}")
            for name in ("trips", "revenue")
        ),
    )


def compute_demand_tiers(
    zone_master: DataFrame, trips: DataFrame, window: DateRange
) -> DataFrame:
    """Assign each current zone a demand tier based on its pickup count quartile."""
    pickup_counts = (
        trips.where(window.holds_time("pickup_datetime"))
        .groupBy(col("pickup_location_id").alias("location_id"))
        .count()
    )
    zones = (
        zone_master.where(is_current())
        .select("location_id")
        .distinct()
        .join(pickup_counts, "location_id", "left")
    )
    ranked_zones = by_score(
        zones, -or_zero("count"), "location_id", row_count=zone_master.count()
    )
    tier = element_at(lit(list(DEMAND_TIERS)), col("tile").cast("int"))
    return with_tile(ranked_zones, "tile", len(DEMAND_TIERS)).select(
        "location_id", tier.alias("demand_tier")
    )
