"""Model hourly demand per zone and rank the features by importance."""

from pyspark.sql import DataFrame, SparkSession

from cordonlens.config import Study
from cordonlens.jobs import reports
from cordonlens.operators import demand
from cordonlens.operators.zones import build_zone_dimension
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
    segments_df: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Train a model, write its fit metrics, feature importance and hourly SHAP curve, and return them unrounded.

    Segment assignments default to the `zone_segments` table in `zones_dir` unless `segments_df` is provided.
    """
    zones = ZoneTables(spark, zones_dir)
    summary_df = SummaryStore(spark, summary_dir).read(*study.zone_periods)
    zone_dim_df = build_zone_dimension(zones.lookup, zones.sets, study)
    features_df = demand.build_zone_hour_features(
        summary_df,
        zone_dim_df,
        zones.segments if segments_df is None else segments_df,
        study,
    )
    explanations_df = materialize(demand.DemandModel(features_df, study).explanations())

    tables = {
        reports.DEMAND_FIT: demand.build_fit_report(explanations_df),
        reports.DEMAND_IMPORTANCE: demand.compute_feature_importance(explanations_df),
        reports.DEMAND_HOUR_CURVE: demand.compute_hourly_shap_curve(explanations_df),
    }
    write_reports(spark, tables, results_dir)
    return {report.name: df for report, df in tables.items()}
