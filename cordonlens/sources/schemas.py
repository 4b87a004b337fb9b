"""Explicit schemas for the input tables and the summary. Nothing is inferred from the data."""

from collections.abc import Mapping

RIDESHARE = "fhvhv"
TAXI = "yellow"
DATASETS = (RIDESHARE, TAXI)

FEE_COLUMN = "cbd_congestion_fee"

# The columns that the study reads from each dataset's monthly files.
TRIP_COLUMNS = {
    RIDESHARE: {
        "hvfhs_license_num": "string",
        "request_datetime": "timestamp_ntz",
        "pickup_datetime": "timestamp_ntz",
        "pulocationid": "bigint",
        "dolocationid": "bigint",
        "trip_miles": "double",
        "trip_time": "bigint",
        "base_passenger_fare": "double",
        "tolls": "double",
        "bcf": "double",
        "sales_tax": "double",
        "congestion_surcharge": "double",
        "airport_fee": "double",
        "tips": "double",
        "driver_pay": "double",
        FEE_COLUMN: "double",
    },
    TAXI: {
        "tpep_pickup_datetime": "timestamp_ntz",
        "tpep_dropoff_datetime": "timestamp_ntz",
        "pulocationid": "bigint",
        "dolocationid": "bigint",
        "trip_distance": "double",
        "fare_amount": "double",
        "tip_amount": "double",
        "total_amount": "double",
        FEE_COLUMN: "double",
    },
}

ZONE_LOOKUP_SCHEMA = "locationid bigint, borough string, zone_name string"
ZONE_SETS_SCHEMA = "locationid bigint, set_name string"
ZONE_SHAPES_SCHEMA = (
    "locationid bigint, zone_name string, borough string, geometry string"
)
ZONE_SEGMENTS_SCHEMA = "locationid bigint, segment_id bigint"
SEGMENT_NAMES_SCHEMA = "segment_id bigint, segment_name string"

# Key columns of the hourly summary and of its route-level variant, which adds the dropoff zone.
_PICKUP_KEYS = {
    "dataset": "string",
    "month": "date",
    "trip_date": "date",
    "hour": "int",
    "company": "string",
    "pu_zone": "bigint",
}
HOURLY_KEYS = {**_PICKUP_KEYS, "trip_group": "string"}
ROUTE_KEYS = {**_PICKUP_KEYS, "do_zone": "bigint", "trip_group": "string"}

# Summary measures. All are additive (sums or counts), so they roll up to any coarser grain.
MEASURES = {
    "trips": "bigint",
    "sum_miles": "double",
    "sum_trip_seconds": "bigint",
    "sum_rider_cost": "double",
    "sum_base_fare": "double",
    "sum_driver_pay": "double",
    "sum_tips": "double",
    "sum_cbd_fee": "double",
    "tolled_trips": "bigint",
    "sum_wait_seconds": "double",
    "wait_trips": "bigint",
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def raw_trip_schema(dataset: str) -> str:
    """Return the DDL schema of a dataset's raw trips, including the source file's month as `file_month`."""
    return to_ddl({"file_month": "date", **TRIP_COLUMNS[dataset]})
