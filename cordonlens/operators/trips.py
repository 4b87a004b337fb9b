"""Conform raw rideshare and taxi trips to a common schema and validate them."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cordonlens.config import TripLimits
from cordonlens.functions.dates import seconds_between_sql
from cordonlens.functions.labels import OTHER_COMPANY, PLATFORMS, TAXI_COMPANY
from cordonlens.operators.zones import with_trip_group
from cordonlens.runtime import union_all
from cordonlens.sources.schemas import FEE_COLUMN, RIDESHARE, TAXI

CLEAN_COLUMNS = (
    "trip_date",
    "hour",
    "company",
    "pu_zone",
    "do_zone",
    "trip_group",
    "miles",
    "trip_seconds",
    "rider_cost",
    "base_fare",
    "driver_pay",
    "tips",
    "cbd_fee",
    "wait_seconds",
)

_FEE_EXPR = f"coalesce({FEE_COLUMN}, 0)"


def _prevent_inlining(expression: str) -> str:
    """Wrap an expression in a single-row generator so the optimizer does not inline it into every filter that uses it.

    Timestamp arithmetic is the most expensive part of a scan. This evaluates it once per row, after the cheap filters.
    """
    return f"explode(array({expression}))"


def _rideshare_columns() -> tuple[str, ...]:
    when_clauses = " ".join(
        f"WHEN '{licence}' THEN '{name}'" for licence, name in PLATFORMS.items()
    )
    wait_expr = seconds_between_sql("request_datetime", "pickup_datetime")
    charges_expr = (
        "base_passenger_fare + tolls + bcf + sales_tax + congestion_surcharge"
    )
    return (
        f"'{RIDESHARE}' AS dataset",
        "file_month",
        "pickup_datetime AS pickup",
        f"CASE hvfhs_license_num {when_clauses} ELSE '{OTHER_COMPANY}' END AS company",
        "hvfhs_license_num AS licence",
        "pulocationid AS pu_zone",
        "dolocationid AS do_zone",
        "trip_miles AS miles",
        "trip_time AS trip_seconds",
        f"{charges_expr} + coalesce(airport_fee, 0) + {_FEE_EXPR} AS rider_cost",
        "base_passenger_fare AS base_fare",
        "driver_pay",
        "tips",
        f"{_FEE_EXPR} AS cbd_fee",
        f"if(request_datetime <= pickup_datetime, {wait_expr}, NULL) AS wait_seconds",
    )


def _taxi_columns() -> tuple[str, ...]:
    duration_expr = seconds_between_sql("tpep_pickup_datetime", "tpep_dropoff_datetime")
    return (
        f"'{TAXI}' AS dataset",
        "file_month",
        "tpep_pickup_datetime AS pickup",
        f"'{TAXI_COMPANY}' AS company",
        "string(NULL) AS licence",
        "pulocationid AS pu_zone",
        "dolocationid AS do_zone",
        "trip_distance AS miles",
        f"{_prevent_inlining(duration_expr)} AS trip_seconds",
        "total_amount - tip_amount AS rider_cost",
        "fare_amount AS base_fare",
        "double(NULL) AS driver_pay",
        "tip_amount AS tips",
        f"{_FEE_EXPR} AS cbd_fee",
        "bigint(NULL) AS wait_seconds",
    )


def conform(
    raw_dfs: Mapping[str, DataFrame], limits: TripLimits, keep_raw: bool = False
) -> DataFrame:
    """Map one or both raw datasets to a common schema and union them. No rows are dropped.

    `rider_cost` is the total paid by the rider, excluding the tip. `wait_seconds` is the time from request to pickup,
    or null if negative or implausibly long. Taxi data has no wait times or driver pay. If `keep_raw` is set, the
    original row is preserved in the `raw` struct column.
    """
    select_exprs = {RIDESHARE: _rideshare_columns(), TAXI: _taxi_columns()}
    raw_struct = ["struct(*) AS raw"] if keep_raw else []
    trips = union_all(
        df.selectExpr(*select_exprs[dataset], *raw_struct)
        for dataset, df in raw_dfs.items()
    )
    return trips.selectExpr(
        "* EXCEPT (wait_seconds)",
        f"if(wait_seconds < {limits.wait_seconds}, wait_seconds, NULL) AS wait_seconds",
        f"{_prevent_inlining('to_date(pickup)')} AS trip_date",
    )


def validity_rules(limits: TripLimits) -> dict[str, str]:
    """Return the validation rules for conformed trips as named SQL predicates. A null value fails its rule."""
    return {
        "month": "trunc(trip_date, 'month') = trunc(file_month, 'month')",
        "distance": f"miles > 0 AND miles < {limits.miles}",
        "duration": f"trip_seconds > 0 AND trip_seconds < {limits.seconds}",
        "fare": "base_fare > 0",
        "speed": f"try_divide(miles, trip_seconds / 3600) < {limits.mph}",
        "zone": f"pu_zone < {limits.zone_id} AND do_zone < {limits.zone_id}",
    }


def passes_all_rules(rules: Mapping[str, str]) -> Column:
    return F.expr(" AND ".join(rules.values()))


def _filter_and_classify(
    trips: DataFrame, rules: Mapping[str, str], zone_sets: DataFrame
) -> DataFrame:
    valid = trips.where(passes_all_rules(rules)).selectExpr(
        "*", "trunc(trip_date, 'month') AS month", "hour(pickup) AS hour"
    )
    return with_trip_group(valid, zone_sets)


def clean_trips(
    trips: DataFrame, zone_sets: DataFrame, limits: TripLimits
) -> DataFrame:
    """Return the conformed trips that pass validation, adding month, hour and trip group. Does not deduplicate."""
    return _filter_and_classify(trips, validity_rules(limits), zone_sets)


def late_trips(
    trips: DataFrame, zone_sets: DataFrame, limits: TripLimits, since: date
) -> DataFrame:
    """Like `clean_trips`, but return otherwise valid trips from `since` onward that arrived in a later month's file."""
    is_late = f"trip_date >= DATE '{since}' AND trip_date < trunc(file_month, 'month')"
    return _filter_and_classify(
        trips, validity_rules(limits) | {"month": is_late}, zone_sets
    ).drop("file_month")


def with_reject_reason(trips: DataFrame, limits: TripLimits) -> DataFrame:
    """Add `reason`: the name of the first validation rule that a conformed trip fails, or null if it is valid."""
    when_clauses = " ".join(
        f"WHEN ({rule}) IS NOT TRUE THEN '{name}'"
        for name, rule in validity_rules(limits).items()
    )
    return trips.selectExpr("*", f"CASE {when_clauses} END AS reason")
