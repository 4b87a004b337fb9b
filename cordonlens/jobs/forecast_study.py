"""Train a forecast model on pre-toll demand, validate it on a placebo period, and estimate trips lost to the toll."""

from pyspark.sql import DataFrame, SparkSession

from cordonlens.config import Study
from cordonlens.jobs import reports
from cordonlens.operators import forecast
from cordonlens.operators.zones import with_control_flag, build_zone_dimension
from cordonlens.runtime import materialize
from cordonlens.sources.csv_files import write_reports
from cordonlens.sources.summary_store import SummaryStore
from cordonlens.sources.zone_tables import ZoneTables


def run(
    spark: SparkSession,
    summary_dir: str,
    zones_dir: str,
    results_dir: str,
    study: Study = Study(),
) -> dict[str, DataFrame]:
    """Write the forecast reports and return them unrounded. The dashboard export reuses the daily forecast."""
    zones = ZoneTables(spark, zones_dir)
    zone_dim_df = build_zone_dimension(zones.lookup, zones.sets, study)
    summary_df = with_control_flag(SummaryStore(spark, summary_dir).read(), zone_dim_df)
    predictions_df = materialize(
        forecast.predict_with_placebo(
            forecast.build_daily_features(summary_df, study), study
        )
    )

    daily_forecast_df = forecast.daily_forecast(predictions_df, study)
    tables = {
        reports.DAILY_FORECAST: daily_forecast_df,
        reports.WEEKLY_FORECAST: forecast.aggregate_weekly_totals(daily_forecast_df),
        reports.FORECAST_PLACEBO: forecast.build_placebo_report(predictions_df, study),
        reports.FORECAST_EFFECTS: forecast.compute_yearly_effects(
            daily_forecast_df, study
        ),
    }
    write_reports(spark, tables, results_dir)
    return {report.name: df for report, df in tables.items()}
