"""Explicit schemas for the raw tables, so that reads skip schema inference."""

LOAD_METADATA_COLUMNS = ("_load_id", "_source_file", "_loaded_at")

_METER_SCHEMA_TEMPLATE = """
    vendorid bigint, {prefix}_pickup_datetime timestamp_ntz, {prefix}_dropoff_datetime timestamp_ntz,
    passenger_count bigint, trip_distance double, ratecodeid bigint, store_and_fwd_flag string,
    pulocationid bigint, dolocationid bigint, payment_type bigint, fare_amount double, extra double,
    mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double,
    total_amount double, congestion_surcharge double, {own_columns},
    _load_id string, _source_file string, _loaded_at timestamp_ntz"""

RAW_SCHEMAS = {
    "yellow_tripdata": _METER_SCHEMA_TEMPLATE.format(
        prefix="tpep", own_columns="airport_fee double"
    ),
    "green_tripdata": _METER_SCHEMA_TEMPLATE.format(
        prefix="lpep", own_columns="ehail_fee double, trip_type bigint"
    ),
    "for_hire_tripdata": """
        hvfhs_license_num string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz,
        pulocationid bigint, dolocationid bigint, trip_miles double, base_passenger_fare double, tips double,
        _load_id string, _source_file string, _loaded_at timestamp_ntz""",
    "trip_assignment": """
        assignment_id string, trip_key string, shift_id string, driver_id bigint, vehicle_id bigint,
        assigned_ts timestamp_ntz, assignment_method string""",
    "driver_shift": """
        shift_id string, vehicle_id bigint, driver_id bigint, shift_start_ts timestamp_ntz,
        shift_end_ts timestamp_ntz, derived_end_ts timestamp_ntz, odometer_start double,
        odometer_end double, telematics_source string""",
    "driver_status_event": """
        event_id string, shift_id string, driver_id bigint, vehicle_id bigint, event_ts timestamp_ntz,
        status_code string, zone_id bigint, received_ts timestamp_ntz, source_system string""",
    "fleet_driver": """
        driver_id bigint, hack_licence_no string, driver_ref string, engagement_type string,
        home_garage_id bigint, hire_date date, termination_date date, is_wav_certified boolean,
        driver_status string, primary_vehicle_id bigint, lease_type string, lease_rate double,
        revenue_share_pct double""",
    "fleet_vehicle": """
        vehicle_id bigint, medallion_number string, vin string, make string, model string,
        model_year bigint, fuel_type string, wheelchair_accessible boolean, garage_id bigint,
        garage_name string, bay_capacity bigint, in_service_date date, retired_date date""",
    "maintenance_event": """
        maintenance_id string, vehicle_id bigint, started_date date, down_days bigint,
        maintenance_type string, cost_usd double, work_notes string""",
    "zone_master": """
        location_id bigint, borough_name string, zone_label string, service_zone string,
        reporting_region string, centroid_lat double, centroid_lon double, area_sq_mi double,
        resident_population bigint, is_airport_zone boolean, is_congestion_zone boolean,
        zone_class string, demand_tier string, valid_from_date date, valid_to_date date,
        source_version bigint, _loaded_at timestamp_ntz""",
    "vendor_master": """
        vendor_id bigint, vendor_legal_name string, vendor_short_code string, contract_tier string,
        valid_from_date date, valid_to_date date, source_version bigint, is_approved boolean""",
    "zone_poi": "poi_id string, location_id bigint, poi_category string, demand_weight bigint, poi_name string",
    "weather_daily": """
        observation_id string, obs_date date, borough_name string, temp_avg_f double,
        precip_inches double, snow_inches double, wind_mph double""",
}
