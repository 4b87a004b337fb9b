"""Queries for the individual dashboard tables and the full dashboard export."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cordonlens.config import Study
from cordonlens.jobs import causal_study, dashboard_export, forecast_study, whole_study
from cordonlens.operators import causal, dashboard, forecast, opportunity
from cordonlens.operators.summary import DAILY_KEYS, aggregate_daily_totals
from cordonlens.plans.forecast.queries import counterfactual_daily_forecast
from cordonlens.plans.inputs import STUDY, Inputs
from cordonlens.runtime import run_concurrently, materialize, new_scratch_path
from cordonlens.sources.schemas import RIDESHARE


def monthly_toll_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and toll revenue by month and company."""
    return dashboard.aggregate_monthly_toll_revenue(Inputs(spark, data_dir).summary())


def weekly_trips_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the focal company's trips by week and trip group."""
    return dashboard.aggregate_weekly_trips_by_group(
        Inputs(spark, data_dir).summary(RIDESHARE), STUDY
    )


def weekly_actual_vs_forecast(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Compare actual weekly toll-zone trips with the no-toll counterfactual forecast."""
    return dashboard.build_actual_vs_forecast(
        counterfactual_daily_forecast(spark, data_dir, study), study
    )


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly distribution of trips by area and day type."""
    inputs = Inputs(spark, data_dir)
    return dashboard.build_hourly_demand_profile(
        inputs.summary(RIDESHARE), inputs.zones.sets, STUDY
    )


def _build_effects_panel(daily_totals: DataFrame, study: Study) -> DataFrame:
    regression_effects, adjusted_effects = run_concurrently(
        daily_totals.sparkSession,
        [
            lambda: causal.estimate_kpi_effects(daily_totals, study),
            lambda: forecast.estimate_adjusted_effects(
                forecast.build_daily_features(daily_totals, study), study
            ),
        ],
    )
    return dashboard.build_effects_panel(regression_effects, adjusted_effects, study)


def effects_panel(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Return the eight regression estimates and the adjusted forecast effect for trips entering the toll zone."""
    return _build_effects_panel(
        materialize(
            aggregate_daily_totals(
                Inputs(spark, data_dir).summary_with_control(RIDESHARE)
            )
        ),
        study,
    )


def kpi_tiles(spark: SparkSession, data_dir: str, study: Study = STUDY) -> DataFrame:
    """Return the five headline KPIs: tolls paid, speed, driver pay, trips and repositioning upside."""
    inputs = Inputs(spark, data_dir)
    totals = materialize(
        opportunity.aggregate_segment_totals(
            inputs.summary_with_control(), inputs.zones.segments, *DAILY_KEYS
        )
    )
    economics = opportunity.compute_segment_economics(
        totals, inputs.zones.segments, inputs.zones.segment_names, study
    )
    monthly_revenue = dashboard.aggregate_monthly_toll_revenue(totals)
    grid = opportunity.build_opportunity_grid(economics, study)
    return dashboard.kpi_tiles(
        monthly_revenue, _build_effects_panel(totals, study), grid
    )


def zone_map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the map layer of zone geometries, segments and KPI changes, and return its unrounded rows."""
    inputs = Inputs(spark, data_dir)
    zones = inputs.zones
    layer = dashboard.build_zone_map_layer(
        zones.shapes,
        inputs.zone_changes(),
        zones.segments,
        zones.segment_names,
        zones.sets,
    )
    layer = materialize(layer)
    dashboard_export.write_map(layer, new_scratch_path(spark, "dashboard"))
    return layer


def export_dashboard(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Run the upstream stages and then the dashboard export, and return each output's row count."""
    inputs = Inputs(spark, data_dir)
    stage_dirs = inputs.store_summary(), data_dir, new_scratch_path(spark, "results")
    stages = causal_study.write_kpi_effects, forecast_study.run
    run_concurrently(
        spark, [partial(stage, spark, *stage_dirs, study) for stage in stages]
    )
    dashboard_dir = new_scratch_path(spark, "dashboard")
    tables = dashboard_export.run(
        spark,
        *stage_dirs,
        dashboard_dir,
        inputs.zones.segments,
        inputs.zones.segment_names,
        study
    )
    return tables["dashboard_outputs"]


def run_whole_study(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Run the full pipeline with learned clusters as the zone grouping, and return the KPI tiles as written."""
    return whole_study.run(
        spark, data_dir, data_dir, new_scratch_path(spark, "study"), study
    )["kpi_tiles"]
