"""Warehouse model definitions: each model's dependencies, grain and tests."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterhouse.models import (
    conform,
    demand,
    dimensions,
    finance,
    fleet,
    flows,
    rollups,
    scorecards,
    shifts,
    staging,
    status,
    trip_quality,
    trips,
    weather,
    zones,
)
from meterhouse.operators.versions import VALID_FROM
from meterhouse.plans.build import Model, TableResolver
from meterhouse.quality import assertions
from meterhouse.settings import Settings
from meterhouse.sources import lookups
from meterhouse.sources.inline import create_inline_table
from meterhouse.sources.raw import FLEETS, trip_table
from meterhouse.sources.schemas import LOAD_METADATA_COLUMNS
from meterhouse.sources.seeds import SEED_SCHEMAS
from meterhouse.sources.warehouse import repartition_by_day

# Layers whose tables feed other models and are excluded from the run summary.
HELPER_LAYERS = ("seeds", "lookup", "staging")


def define_warehouse_models(spark: SparkSession, settings: Settings) -> list[Model]:
    """Return all models in dependency order. Raw tables and upstream models are both resolved by name."""
    factories = (
        _define_staging_models,
        _define_dimension_models,
        _define_trip_models,
        _define_trip_report_models,
        _define_shift_models,
        _define_fleet_report_models,
    )
    return [
        *_define_lookup_models(spark, settings),
        *(model for factory in factories for model in factory(settings)),
    ]


def _read_trip_fact(table: TableResolver) -> DataFrame:
    return trips.conform_trip_fact(table("fct_trip"))


def _read_zone_master(table: TableResolver) -> DataFrame:
    return zones.dimension_to_master(table("dim_zone"))


def _define_lookup_models(spark: SparkSession, settings: Settings) -> list[Model]:
    def build_seed(name: str, _: TableResolver) -> DataFrame:
        return create_inline_table(
            spark, getattr(settings.bands, name), SEED_SCHEMAS[name]
        )

    def build_boroughs(_: TableResolver) -> DataFrame:
        schema = "borough_name string, borough_code string, is_core_market boolean"
        return create_inline_table(spark, settings.boroughs, schema)

    return [
        Model(
            "seeds",
            "daypart_bands",
            partial(build_seed, "daypart"),
            key=["hour_of_day"],
        ),
        Model(
            "seeds",
            "distance_bands",
            partial(build_seed, "distance"),
            key=["band_order"],
        ),
        Model(
            "seeds",
            "duration_bands",
            partial(build_seed, "duration"),
            key=["band_order"],
        ),
        Model("seeds", "fare_bands", partial(build_seed, "fare"), key=["band_order"]),
        Model("seeds", "boroughs", build_boroughs, key=["borough_name"]),
        Model(
            "lookup",
            "payment_methods",
            lambda _: lookups.payment_methods(spark),
            key=["payment_type"],
        ),
        Model(
            "lookup",
            "rate_plans",
            lambda _: lookups.rate_plans(spark),
            key=["rate_code_id"],
        ),
        Model(
            "lookup",
            "service_types",
            lambda _: lookups.service_types(spark),
            key=["service_type"],
        ),
        Model(
            "lookup",
            "fare_regimes",
            lambda _: lookups.fare_regimes(spark),
            key=["regime_code"],
        ),
        Model(
            "lookup",
            "garages",
            lambda table: fleet.garage_dimension(table("fleet_vehicle")),
            key=["garage_key"],
        ),
        Model(
            "lookup",
            "zone_poi_bridge",
            lambda table: zones.build_poi_bridge(table("zone_poi")),
            key=["poi_id"],
        ),
    ]


def _define_staging_models(_: Settings) -> list[Model]:
    def stage_trips(table: TableResolver) -> DataFrame:
        records = conform.conform({name: table(trip_table(name)) for name in FLEETS})
        attributed_df = conform.attributed_trips(
            records, table("trip_assignment"), conform.MERGEABLE_COLUMNS
        )
        return attributed_df.sortWithinPartitions("pickup_datetime")

    return [
        Model(
            "staging",
            "trips",
            stage_trips,
            key=["trip_key"],
            accepted={"service_type": FLEETS},
        ),
        Model(
            "staging",
            "shifts",
            lambda table: staging.stage_shifts(table("driver_shift")),
            key=["shift_id"],
            required=["shift_start_ts", "effective_end_ts"],
        ),
        # Trips look up vendors here because the vendor dimension includes trip counts and changes with every load.
        Model(
            "staging",
            "vendors",
            lambda table: table("vendor_master"),
            key=["vendor_id", VALID_FROM],
        ),
    ]


def _define_dimension_models(settings: Settings) -> list[Model]:
    def build_dim_zone(table: TableResolver) -> DataFrame:
        versions = zones.build_zone_dimension(table("zone_master"), table("zone_poi"))
        enriched_df = versions.join(table("boroughs"), "borough_name", "left")
        return enriched_df.select(*versions.columns, "borough_code", "is_core_market")

    def build_dim_vehicle(table: TableResolver) -> DataFrame:
        vehicles = table("fleet_vehicle")
        maintenance_events = table("maintenance_event")
        return fleet.vehicle_dimension(
            vehicles, table("garages"), maintenance_events, settings.as_of
        )

    return [
        Model(
            "core",
            "dim_zone",
            build_dim_zone,
            key=["zone_key"],
            required=["zone_natural_key", "is_current_version"],
            accepted={
                "borough_name": [borough.borough_name for borough in settings.boroughs]
            },
            assertions=lambda _: [assertions.zone_version_overlap("zone_natural_key")],
        ),
        Model(
            "intermediate",
            "int_zone_attributes",
            lambda table: zones.get_current_zone_attributes(
                _read_zone_master(table), table("zone_poi")
            ),
            key=["location_id"],
        ),
        Model(
            "core",
            "dim_driver",
            lambda table: fleet.driver_dimension(
                table("fleet_driver"), table("garages"), settings.as_of
            ),
            key=["driver_key"],
            references={"garage_key": "garages.garage_key"},
        ),
        Model(
            "core",
            "dim_vehicle",
            build_dim_vehicle,
            key=["vehicle_key"],
            required=["medallion_number"],
        ),
        Model(
            "core",
            "fct_maintenance",
            lambda table: fleet.maintenance_fact(
                table("maintenance_event"), table("fleet_vehicle")
            ),
            key=["maintenance_id"],
        ),
    ]


def _define_trip_models(settings: Settings) -> list[Model]:
    incremental_trip_model = partial(Model, key=["trip_key"], row_by_row_from="trips")
    return [
        incremental_trip_model(
            "intermediate",
            "int_trips_enriched",
            lambda table: trips.enrich_trips(table("trips")),
            accepted={"airport_fee_status": ["present", "missing", "not_applicable"]},
            assertions=lambda _: [assertions.AIRPORT_FEE_ONLY_ON_YELLOW],
        ),
        incremental_trip_model(
            "intermediate",
            "int_trip_fare_components",
            lambda table: trips.compute_fare_components(table("trips")),
        ),
        incremental_trip_model(
            "intermediate",
            "int_trip_quality_flags",
            lambda table: trip_quality.quality_flags(
                table("trips"), _read_zone_master(table), settings
            ),
        ),
        Model(
            "core",
            "dim_trip_quality",
            lambda table: trip_quality.quality_dimension(
                table("int_trip_quality_flags")
            ),
            key=["trip_quality_key"],
        ),
        Model(
            "core",
            "dim_date",
            lambda table: dimensions.date_dimension(
                table("trips"), settings.calendar, settings.holidays
            ),
            key=["date_key"],
            required=["calendar_date"],
        ),
        Model(
            "core",
            "dim_vendor",
            lambda table: dimensions.vendor_dimension(table("vendors"), table("trips")),
            key=["vendor_key"],
            required=["vendor_natural_key"],
        ),
        incremental_trip_model(
            "core",
            "fct_trip",
            lambda table: trips.build_trip_fact(
                table("trips").drop(*LOAD_METADATA_COLUMNS),
                _read_zone_master(table),
                table("vendors"),
                settings,
            ),
            required=["is_fleet_attributed"],
            references={
                "pickup_zone_key": "dim_zone.zone_key",
                "dropoff_zone_key": "dim_zone.zone_key",
                "vendor_key": "dim_vendor.vendor_key",
                "trip_quality_key": "dim_trip_quality.trip_quality_key",
                "shift_id": "shifts.shift_id",
                "payment_method_key": "payment_methods.payment_type",
            },
            assertions=lambda table: [assertions.trip_rowcount(table("trips"))],
            monthly_by="pickup_date",
            is_arranged=True,
        ),
    ]


def _define_trip_report_models(settings: Settings) -> list[Model]:
    window = settings.window

    def build_band_profile(table: TableResolver) -> DataFrame:
        return demand.with_band_names(
            demand.band_profile(
                _read_trip_fact(table), _read_zone_master(table), settings
            ),
            settings.bands,
        )

    return [
        Model(
            "agg",
            "agg_trip_zone_daily",
            lambda table: demand.zone_daily(
                _read_trip_fact(table), _read_zone_master(table), window
            ),
            key=["pickup_date", "pickup_location_id"],
        ),
        Model(
            "agg",
            "agg_trip_zone_daypart_dow",
            lambda table: demand.demand_cube(
                _read_trip_fact(table), _read_zone_master(table), settings
            ),
            key=[
                *("pickup_location_id", "zone_name", "borough_name"),
                *("reporting_region", "zone_class", "is_airport_zone"),
                *(
                    "day_of_week",
                    "is_non_working_day",
                    "daypart_code",
                    "is_peak",
                    "service_type_key",
                ),
            ],
            required=["trip_count"],
        ),
        Model(
            "agg",
            "agg_trip_band_profile",
            build_band_profile,
            key=[
                *("distance_band_order", "duration_band_order", "fare_band_order"),
                *("service_type_key", "pickup_borough", "daypart_code"),
            ],
        ),
        Model(
            "agg",
            "agg_od_flow_matrix",
            lambda table: flows.zone_flows(
                _read_trip_fact(table), _read_zone_master(table), window
            ),
            key=[
                *(
                    "origin_location_id",
                    "origin_zone",
                    "origin_borough",
                    "origin_is_airport",
                ),
                *("dest_location_id", "dest_zone", "dest_borough", "dest_is_airport"),
            ],
        ),
        Model(
            "agg",
            "agg_weather_demand_daily",
            lambda table: weather.weather_demand(
                table("weather_daily"),
                _read_trip_fact(table),
                _read_zone_master(table),
                settings,
            ),
            key=["obs_date", "borough_name"],
        ),
        Model(
            "finance",
            "mart_daily_zone_revenue",
            lambda table: finance.daily_zone_revenue(
                _read_trip_fact(table), _read_zone_master(table), window
            ),
            key=["trip_date", "pickup_location_id"],
            required=["trip_date", "total_revenue"],
            references={"pickup_location_id": "dim_zone.zone_natural_key"},
        ),
        Model(
            "finance",
            "mart_monthly_service_summary",
            lambda table: finance.monthly_service_summary(
                _read_trip_fact(table), table("payment_methods"), window
            ),
            key=["trip_month", "service_type", "payment_method_name"],
            required=["trip_month"],
            accepted={"service_type": FLEETS},
        ),
        Model(
            "finance",
            "mart_revenue_component_bridge",
            lambda table: finance.revenue_component_bridge(
                _read_trip_fact(table), _read_zone_master(table), window
            ),
            key=["trip_month", "service_type_key", "borough_name", "component_name"],
            required=["component_name"],
        ),
        Model(
            "ops",
            "mart_trip_quality_scorecard",
            lambda table: trip_quality.quality_scorecard(
                table("trips"), _read_zone_master(table), table("vendors"), settings
            ),
            key=["trip_month", "vendor_id", "vendor_legal_name", "service_type_key"],
        ),
    ]


def _define_shift_models(settings: Settings) -> list[Model]:
    def build_fct_status_interval(table: TableResolver) -> DataFrame:
        intervals = status.close_intervals(
            status.open_intervals(table("driver_status_event")), table("driver_shift")
        )
        return status.build_interval_fact(
            repartition_by_day(intervals, "interval_start_ts"),
            _read_zone_master(table),
            settings.bands,
        )

    def build_fct_shift(table: TableResolver) -> DataFrame:
        economics = shifts.shift_economics(
            table("driver_shift"), _read_trip_fact(table), table("fleet_driver")
        )
        return shifts.build_shift_fact(economics, table("int_shift_occupancy"))

    return [
        Model(
            "core",
            "fct_status_interval",
            build_fct_status_interval,
            key=["interval_id"],
            accepted={"status_code": lookups.STATUS_CODES},
            assertions=lambda _: [assertions.NEGATIVE_INTERVALS],
            monthly_by="interval_date",
            is_arranged=True,
        ),
        Model(
            "intermediate",
            "int_shift_occupancy",
            lambda table: shifts.shift_occupancy(
                table("driver_shift"), table("fct_status_interval")
            ),
            key=["shift_id"],
            required=["online_seconds"],
            assertions=lambda _: [assertions.SHIFT_TIME_BUDGET],
        ),
        Model(
            "core",
            "fct_shift",
            build_fct_shift,
            key=["shift_id"],
            references={
                "driver_key": "dim_driver.driver_key",
                "vehicle_key": "dim_vehicle.vehicle_key",
            },
        ),
        Model(
            "agg",
            "agg_zone_occupancy_hourly",
            lambda table: status.aggregate_zone_hourly(
                table("fct_status_interval"), _read_zone_master(table)
            ),
            key=["interval_date", "interval_hour", "location_id"],
        ),
        Model(
            "agg",
            "agg_zone_monthly",
            lambda table: status.aggregate_zone_monthly(
                table("fct_status_interval"), _read_zone_master(table), settings.window
            ),
            key=["month_start_date", "zone_natural_key"],
            required=["month_start_date", "zone_natural_key"],
            assertions=lambda table: [
                assertions.zone_monthly_hours(
                    table("agg_zone_occupancy_hourly"), settings.window
                ),
                assertions.ZONE_MONTHLY_RATE,
            ],
        ),
    ]


def _define_fleet_report_models(settings: Settings) -> list[Model]:
    return [
        Model(
            "agg",
            "agg_driver_daily",
            lambda table: rollups.driver_daily(
                table("fct_shift"), table("fleet_driver")
            ),
            key=["shift_date", "driver_key"],
        ),
        Model(
            "agg",
            "agg_driver_monthly",
            lambda table: rollups.driver_monthly(table("agg_driver_daily")),
            key=["month_start_date", "driver_key"],
        ),
        Model(
            "agg",
            "agg_vehicle_daily",
            lambda table: rollups.vehicle_daily(
                table("fct_shift"), table("fleet_vehicle")
            ),
            key=["shift_date", "vehicle_key"],
        ),
        Model(
            "agg",
            "agg_vehicle_monthly",
            lambda table: rollups.vehicle_monthly(
                table("agg_vehicle_daily"), table("maintenance_event")
            ),
            key=["month_start_date", "vehicle_key"],
        ),
        Model(
            "agg",
            "agg_garage_monthly",
            lambda table: rollups.garage_monthly(
                table("agg_vehicle_monthly"), table("garages")
            ),
            key=["month_start_date", "garage_key"],
        ),
        Model(
            "ops",
            "mart_driver_scorecard",
            lambda table: scorecards.driver_scorecard(
                table("agg_driver_monthly"), settings.ranking_floor_hours
            ),
            key=["driver_key"],
            required=["is_below_ranking_floor"],
        ),
        Model(
            "ops",
            "mart_vehicle_utilisation",
            lambda table: scorecards.vehicle_utilisation(
                table("agg_vehicle_monthly"), table("dim_vehicle")
            ),
            key=["vehicle_key"],
        ),
    ]
