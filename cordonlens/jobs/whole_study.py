"""Run the end-to-end pipeline, from raw trip files to the dashboard export."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cordonlens.config import Study
from cordonlens.jobs import (
    causal_study,
    dashboard_export,
    demand_study,
    forecast_study,
    ingest,
    positioning,
    zone_clustering,
)
from cordonlens.runtime import run_concurrently


def run(
    spark: SparkSession,
    raw_dir: str,
    zones_dir: str,
    output_dir: str,
    study: Study = Study(),
    k: int | None = None,
    cluster_names: Mapping[int, str] | None = None,
    notes: Mapping[int, str] | None = None,
) -> dict[str, DataFrame]:
    """Write the `summary`, `results` and `dashboard` directories under `output_dir`, and return all stages' tables.

    Stages communicate only through files, and independent stages run concurrently. To resume an interrupted run, call
    this again: completed summary partitions are reused, and the much cheaper downstream stages overwrite their output.
    """
    summary_dir, results_dir, dashboard_dir = (
        f"{output_dir}/{name}" for name in ("summary", "results", "dashboard")
    )
    stage_dirs = (summary_dir, zones_dir, results_dir)

    ingest.build_summary(spark, raw_dir, zones_dir, summary_dir, study)
    causal, clusters = run_concurrently(
        spark,
        [
            lambda: causal_study.run(spark, *stage_dirs, study),
            lambda: zone_clustering.run(spark, *stage_dirs, study, k),
        ],
    )
    grouping = zone_clustering.learned_grouping(spark, results_dir)
    segment_names = zone_clustering.cluster_names(grouping, cluster_names)

    def forecast_and_export() -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
        tables = forecast_study.run(spark, *stage_dirs, study)
        return tables, dashboard_export.run(
            spark, *stage_dirs, dashboard_dir, grouping, segment_names, study, notes
        )

    # The forecast and demand models each take minutes to fit and use few cores, so run them concurrently.
    (forecast, exported), demand, opportunities = run_concurrently(
        spark,
        [
            forecast_and_export,
            lambda: demand_study.run(spark, *stage_dirs, study, grouping),
            lambda: positioning.run(
                spark, summary_dir, results_dir, grouping, segment_names, study
            ),
        ],
    )
    return causal | forecast | clusters | demand | opportunities | exported
