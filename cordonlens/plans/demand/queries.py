"""Queries for the zone-hour demand model: features, predictions, evaluation and SHAP explanations."""

from pyspark.sql import DataFrame, SparkSession

from cordonlens.config import Study
from cordonlens.jobs import demand_study
from cordonlens.operators import demand
from cordonlens.plans.inputs import STUDY, Inputs
from cordonlens.runtime import new_scratch_path
from cordonlens.sources.schemas import RIDESHARE


def demand_features(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Build the zone-hour feature table for the demand model."""
    inputs = Inputs(spark, data_dir)
    return demand.build_zone_hour_features(
        inputs.summary(RIDESHARE), inputs.directory, inputs.zones.segments, study
    )


def _fit_demand_model(
    spark: SparkSession, data_dir: str, study: Study
) -> demand.DemandModel:
    return demand.DemandModel(demand_features(spark, data_dir, study), study)


def sample_and_split_zone_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic, fixed-size sample of zone-hours, split it 80/20 and select test rows for SHAP analysis."""
    features = demand_features(spark, data_dir).select(*demand.ZONE_HOUR_KEYS, "trips")
    return demand.sample_and_split(features, STUDY.sampling)


def demand_model_scores(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Return observed and predicted demand for each zone-hour, relative to the zone's average."""
    return (
        _fit_demand_model(spark, data_dir, study)
        .scores()
        .select(*demand.ZONE_HOUR_KEYS, "y", "subset", "prediction")
    )


def demand_model_fit(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Report how much of the variance in demand the model explains on the training and test sets."""
    return demand.build_fit_report(_fit_demand_model(spark, data_dir, study).scores())


def demand_shap_values(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Decompose each zone-hour prediction into a base value and per-feature SHAP values."""
    shap_cols = (f"shap_{name}" for name in demand.FEATURES)
    explanations = _fit_demand_model(spark, data_dir, study).explanations()
    return explanations.select(
        *demand.ZONE_HOUR_KEYS, "y", "prediction", "base_value", *shap_cols
    )


def demand_shap_hour_curve(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Compute the hour-of-day SHAP curve for the toll zone and for the rest of the city."""
    return demand.compute_hourly_shap_curve(
        _fit_demand_model(spark, data_dir, study).explanations()
    )


def demand_shap_dependence(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Compute SHAP dependence, showing which values of each feature raise or lower predicted demand."""
    return demand.compute_feature_dependence(
        _fit_demand_model(spark, data_dir, study).explanations()
    )


def run_demand_study(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Run the demand study and return the features ranked by importance."""
    summary_dir = Inputs(spark, data_dir).store_summary(RIDESHARE)
    return demand_study.run(
        spark, summary_dir, data_dir, new_scratch_path(spark, "results"), study
    )["demand_importance"]
