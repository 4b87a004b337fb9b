"""Compute before/after comparisons, trend checks and toll effect estimates from the stored summary."""

from pyspark.sql import DataFrame, SparkSession

from cordonlens.config import Study
from cordonlens.jobs import reports
from cordonlens.operators import causal, comparisons, trends
from cordonlens.operators.summary import aggregate_daily_totals
from cordonlens.operators.zones import with_control_flag, build_zone_dimension
from cordonlens.runtime import run_concurrently, materialize
from cordonlens.sources.csv_files import write_reports
from cordonlens.sources.summary_store import SummaryStore
from cordonlens.sources.zone_tables import ZoneTables


def _read_summary_with_control_flag(
    spark: SparkSession, summary_dir: str, zones_dir: str, study: Study
) -> DataFrame:
    zones = ZoneTables(spark, zones_dir)
    return with_control_flag(
        SummaryStore(spark, summary_dir).read(),
        build_zone_dimension(zones.lookup, zones.sets, study),
    )


def write_kpi_effects(
    spark: SparkSession,
    summary_dir: str,
    zones_dir: str,
    results_dir: str,
    study: Study = Study(),
) -> None:
    """Write just the KPI effects table, the only output of this study that the dashboard export reads."""
    summary_df = _read_summary_with_control_flag(spark, summary_dir, zones_dir, study)
    reports.DID_KPIS.write(causal.estimate_kpi_effects(summary_df, study), results_dir)


def run(
    spark: SparkSession,
    summary_dir: str,
    zones_dir: str,
    results_dir: str,
    study: Study = Study(),
) -> dict[str, DataFrame]:
    """Write the study's reports as CSV files, then read them back and return them.

    The summary is scanned once to materialize daily totals, from which all reports are derived.
    """
    daily_df = materialize(
        aggregate_daily_totals(
            _read_summary_with_control_flag(spark, summary_dir, zones_dir, study)
        )
    )

    trip_effects_df, kpi_effects_df, event_study_df = run_concurrently(
        spark,
        [
            lambda: causal.estimate_trip_effects(daily_df, study),
            lambda: causal.estimate_kpi_effects(
                daily_df, study, (*causal.KPI_OUTCOMES, "avg_base_fare")
            ),
            lambda: causal.event_study(daily_df, study),
        ],
    )
    tables = {
        reports.BEFORE_AFTER: comparisons.compare_before_after(daily_df, study),
        reports.PARALLEL_TRENDS: trends.compute_parallel_trends(daily_df, study),
        reports.COMPARE_CONTROLS: trends.compare_controls(daily_df, study),
        reports.DID_TRIPS: causal.build_coefficient_table(trip_effects_df),
        reports.EVENT_STUDY: event_study_df,
        reports.DID_ROBUSTNESS: causal.build_robustness_table(trip_effects_df),
        reports.DID_KPIS: kpi_effects_df.where("outcome != 'avg_base_fare'"),
        reports.DID_BASE_FARE: kpi_effects_df.where("outcome = 'avg_base_fare'"),
    }
    write_reports(spark, tables, results_dir)
    saved_tables = {report.name: report.read(spark, results_dir) for report in tables}
    return saved_tables | {
        "did_spec_comparison": causal.compare_specs(saved_tables[reports.DID_KPIS.name])
    }
