"""Queries for the counterfactual (no-toll) forecast, its validation and the estimated trip loss."""

from pyspark.sql import DataFrame, SparkSession

from cordonlens.config import Study
from cordonlens.jobs import forecast_study
from cordonlens.operators import forecast
from cordonlens.plans.inputs import STUDY, Inputs
from cordonlens.runtime import new_scratch_path
from cordonlens.sources.schemas import RIDESHARE


def counterfactual_features(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Build the daily forecast features: calendar, holidays, trend and same-day control trips."""
    return forecast.build_daily_features(
        Inputs(spark, data_dir).summary_with_control(RIDESHARE), study
    )


def counterfactual_daily_forecast(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Return actual and counterfactual daily trips for each treated group."""
    features = counterfactual_features(spark, data_dir, study)
    return forecast.daily_forecast(
        forecast.predict_trips(features, study, [study.forecast_cutoff]), study
    )


def counterfactual_weekly_totals(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Aggregate actual and predicted trips by week over the full history, showing both model fit and toll effect."""
    return forecast.aggregate_weekly_totals(
        counterfactual_daily_forecast(spark, data_dir, study)
    )


def counterfactual_placebo(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Measure forecast error on a six-month pre-toll placebo period, where the effect should be near zero."""
    features = counterfactual_features(spark, data_dir, study)
    return forecast.build_placebo_report(
        forecast.predict_trips(features, study, [study.forecast_placebo.first]), study
    )


def counterfactual_backtest(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Run the placebo test for each quarter of the baseline year, with a simple control ratio as a benchmark."""
    return forecast.backtest(counterfactual_features(spark, data_dir, study), study)


def counterfactual_adjusted_effects(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Estimate the forecast effect per year and group, adjusted for the drift measured by the placebo test."""
    return forecast.estimate_adjusted_effects(
        counterfactual_features(spark, data_dir, study), study
    )


def run_counterfactual_study(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Run the forecast study and return the trips lost per year and treated group."""
    summary_dir = Inputs(spark, data_dir).store_summary(RIDESHARE)
    return forecast_study.run(
        spark, summary_dir, data_dir, new_scratch_path(spark, "results"), study
    )["forecast_effects"]
