"""Descriptive comparisons of KPIs over time. They show what changed, but not whether the toll caused it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cordonlens.config import Study
from cordonlens.functions.labels import NAMED_COMPANIES, PLATFORMS
from cordonlens.operators.summary import (
    CHANGE_COLUMNS,
    filter_matched_periods,
    compute_kpi_changes,
    compute_kpis,
    filter_by_companies,
)

# SQL expressions for the total rider cost and its four components.
_COST_COMPONENTS = {
    "cost": "rider_cost",
    "toll": "cbd_fee",
    "other_fees": "rider_cost - base_fare - cbd_fee",
    "pay": "driver_pay",
    "margin": "base_fare - driver_pay",
}


def compare_before_after(summary: DataFrame, study: Study) -> DataFrame:
    """Compare trips, cost, speed, pay and wait time between the headline periods, per company and trip group."""
    changes = compute_kpi_changes(
        filter_by_companies(summary, *NAMED_COMPANIES),
        study.headline_periods,
        "company",
        "trip_group",
    )
    return changes.selectExpr("company", "trip_group", *CHANGE_COLUMNS)


def compute_monthly_kpis(summary: DataFrame) -> DataFrame:
    """Compute the five KPIs per month, company and trip group."""
    group_keys = ("month", "company", "trip_group")
    return compute_kpis(summary, *group_keys).selectExpr(
        *group_keys, "trips", "avg_cost", "mph", "pay_hr AS driver_pay_hr", "wait_min"
    )


def compute_route_speed_changes(route_summary: DataFrame, study: Study) -> DataFrame:
    """Compute pre-toll and post-toll trip counts and speeds for each route with trips in both periods."""
    route_keys = ("pu_zone", "do_zone", "trip_group")
    changes = compute_kpi_changes(route_summary, study.zone_periods, *route_keys)
    return changes.selectExpr(
        *route_keys,
        "trips_before",
        "trips_after",
        "mph_before",
        "mph_after",
        "speed_pct",
    )


def compute_cost_incidence(trips: DataFrame, study: Study) -> DataFrame:
    """Decompose the change in rider cost per trip into the toll, other fees, driver pay and platform margin.

    Requires cleaned trip-level data rather than a summary, because the components sum to the total only over trips
    where both cost and pay are non-null.
    """
    valid_trips = filter_by_companies(trips, *PLATFORMS.values()).where(
        "rider_cost IS NOT NULL AND driver_pay IS NOT NULL"
    )
    change_exprs = (
        F.expr(
            f"avg({amount_sql}) FILTER (WHERE is_after) - avg({amount_sql}) FILTER (WHERE is_before) AS {component}_change"
        )
        for component, amount_sql in _COST_COMPONENTS.items()
    )
    return (
        filter_matched_periods(valid_trips, study.headline_periods)
        .groupBy("company", "trip_group")
        .agg(
            F.expr("count_if(is_before) AS trips_before"),
            F.expr("count_if(is_after) AS trips_after"),
            *change_exprs,
        )
        .where("trips_before > 0 AND trips_after > 0")
    )
