"""KPI levels and changes, daily panels and weekly trend checks."""

from pyspark.sql import DataFrame, SparkSession

from cordonlens.operators import comparisons, panels, trends
from cordonlens.operators.summary import filter_by_companies
from cordonlens.plans.inputs import STUDY, Inputs
from cordonlens.sources.schemas import RIDESHARE


def _load_focal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_by_companies(
        Inputs(spark, data_dir).summary_with_control(RIDESHARE), STUDY.focal_company
    )


def before_after_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trips, cost, speed, driver pay and wait times between matched pre-toll and post-toll months."""
    return comparisons.compare_before_after(Inputs(spark, data_dir).summary(), STUDY)


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five KPIs per month, company and trip group."""
    return comparisons.compute_monthly_kpis(Inputs(spark, data_dir).summary())


def toll_cost_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the change in rider cost into toll, fees, driver pay and margin."""
    return comparisons.compute_cost_incidence(
        Inputs(spark, data_dir).trips(RIDESHARE), STUDY
    )


def route_speed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in traffic speed on zone-to-zone routes."""
    return comparisons.compute_route_speed_changes(
        Inputs(spark, data_dir).summary(), STUDY
    )


def daily_kpi_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily KPI panel for the three treated groups and the uptown control."""
    return panels.build_daily_panel(
        _load_focal_summary(spark, data_dir), panels.ControlGroup.UPTOWN
    )


def daily_trips_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot daily trip counts to one column per treated group and candidate control."""
    return panels.pivot_daily_trips(_load_focal_summary(spark, data_dir))


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily calendar of the rideshare history with trip counts, date parts and observed federal holidays."""
    return panels.build_daily_calendar(Inputs(spark, data_dir).summary(RIDESHARE))


def parallel_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check weekly treated and outside trips for parallel pre-toll trends."""
    return trends.compute_parallel_trends(
        Inputs(spark, data_dir).summary(RIDESHARE), STUDY
    )


def compare_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how consistently weekly treated trips track each of the two candidate controls."""
    return trends.compare_controls(
        Inputs(spark, data_dir).summary_with_control(RIDESHARE), STUDY
    )
