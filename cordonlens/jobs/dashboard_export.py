"""Export the seven CSV extracts and the zone map used by the dashboard."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cordonlens.config import Study
from cordonlens.functions.numeric import round_columns
from cordonlens.jobs import reports
from cordonlens.operators import dashboard, forecast, opportunity, segments
from cordonlens.operators.zones import build_zone_dimension
from cordonlens.runtime import run_concurrently, materialize, union_all
from cordonlens.sources import geojson
from cordonlens.sources.csv_files import write_reports
from cordonlens.sources.summary_store import SummaryStore
from cordonlens.sources.zone_tables import ZoneTables

MAP_NAME = "zones_map"
MAP_FILE = f"{MAP_NAME}.geojson"


def write_map(layer_df: DataFrame, dashboard_dir: str) -> None:
    geojson.write_features(round_columns(layer_df, 3), dashboard_dir, MAP_FILE)


def run(
    spark: SparkSession,
    summary_dir: str,
    zones_dir: str,
    results_dir: str,
    dashboard_dir: str,
    segments_df: DataFrame,
    segment_names_df: DataFrame,
    study: Study = Study(),
    notes: Mapping[int, str] | None = None,
) -> dict[str, DataFrame]:
    """Write all dashboard outputs, then read them back to return their row counts and the KPI tiles.

    Requires the causal and forecast study results in `results_dir`. This is checked before any output is overwritten.
    """
    kpi_effects_df, daily_forecast_df, yearly_effects_df, placebo_df = (
        report.read(spark, results_dir)
        for report in (
            reports.DID_KPIS,
            reports.DAILY_FORECAST,
            reports.FORECAST_EFFECTS,
            reports.FORECAST_PLACEBO,
        )
    )
    zones = ZoneTables(spark, zones_dir)
    summary_df = SummaryStore(spark, summary_dir).read()
    changes_df = segments.zone_changes(
        summary_df, build_zone_dimension(zones.lookup, zones.sets, study), study
    )
    layer_df = dashboard.build_zone_map_layer(
        zones.shapes, changes_df, segments_df, segment_names_df, zones.sets
    )
    economics_df = opportunity.compute_segment_economics(
        summary_df, segments_df, segment_names_df, study
    )

    monthly_revenue_df, opportunity_grid_df, _ = run_concurrently(
        spark,
        [
            lambda: materialize(dashboard.aggregate_monthly_toll_revenue(summary_df)),
            lambda: materialize(
                opportunity.build_opportunity_grid(economics_df, study)
            ),
            lambda: write_map(layer_df, dashboard_dir),
        ],
    )
    effects_df = dashboard.build_effects_panel(
        kpi_effects_df,
        forecast.adjust_for_placebo(yearly_effects_df, placebo_df),
        study,
    )
    extracts = {
        reports.MONTHLY_TOLL_REVENUE: monthly_revenue_df,
        reports.WEEKLY_TRIPS: dashboard.aggregate_weekly_trips_by_group(
            summary_df, study
        ),
        reports.ACTUAL_VS_FORECAST: dashboard.build_actual_vs_forecast(
            daily_forecast_df, study
        ),
        reports.EFFECTS_PANEL: effects_df,
        reports.HOURLY_PROFILE: dashboard.build_hourly_demand_profile(
            summary_df, zones.sets, study
        ),
        reports.OPPORTUNITY_GRID: opportunity_grid_df,
        reports.KPI_TILES: dashboard.kpi_tiles(
            monthly_revenue_df, effects_df, opportunity_grid_df, notes
        ),
    }
    write_reports(spark, extracts, dashboard_dir)

    outputs = [
        (report.name, "csv", report.read(spark, dashboard_dir)) for report in extracts
    ]
    features_df = geojson.read_features(
        spark, f"{dashboard_dir}/{MAP_FILE}", "locationid bigint"
    )
    outputs.append((MAP_NAME, "geojson", features_df))
    row_counts_df = union_all(
        df.selectExpr(
            f"'{name}' AS extract_name",
            f"'{file_format}' AS format",
            "count(*) AS row_count",
        )
        for name, file_format, df in outputs
    )
    return {
        "dashboard_outputs": row_counts_df,
        "kpi_tiles": reports.KPI_TILES.read(spark, dashboard_dir),
    }
