"""Cluster pickup zones by toll impact, and provide the resulting grouping to downstream stages."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cordonlens.config import Study
from cordonlens.functions.labels import map_values
from cordonlens.jobs import reports
from cordonlens.operators import segments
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
    k: int | None = None,
) -> dict[str, DataFrame]:
    """Write each zone's KPI changes and cluster, and each cluster's areas and busiest zones, from a single model fit.

    Pass `k` to override the number of clusters when a different value is more interpretable.
    """
    zones = ZoneTables(spark, zones_dir)
    summary = SummaryStore(spark, summary_dir).read(*study.zone_periods)
    changes = materialize(
        segments.zone_changes(
            summary, build_zone_dimension(zones.lookup, zones.sets, study), study
        )
    )
    clusters = segments.cluster_zones(changes, study, k)
    report_tables = {
        reports.CLUSTER_AREAS: segments.collect_zones_by_area(
            clusters.zones, "cluster"
        ),
        reports.CLUSTER_BUSIEST_ZONES: segments.collect_zones_by_volume(
            clusters.zones, "cluster"
        ),
        reports.ZONE_CLUSTERS: clusters.zones,
    }
    write_reports(spark, report_tables, results_dir)

    grouping = segments.as_grouping(clusters.zones)
    return {
        "citywide_medians": segments.citywide_medians(changes),
        "cluster_scores": clusters.scores,
        "cluster_profile": segments.profile_segments(
            changes, grouping, cluster_names(grouping)
        ),
        **{report.name: table for report, table in report_tables.items()},
    }


def learned_grouping(spark: SparkSession, results_dir: str) -> DataFrame:
    """Load the cluster assignments written by `run` as a zone grouping."""
    return segments.as_grouping(reports.ZONE_CLUSTERS.read(spark, results_dir))


def cluster_names(
    grouping: DataFrame, names: Mapping[int, str] | None = None
) -> DataFrame:
    """Map each cluster ID to its segment name in `names`, defaulting to "Cluster <id>"."""
    default_name = F.expr("concat('Cluster ', segment_id)")
    name = (
        F.coalesce(map_values("segment_id", names), default_name)
        if names
        else default_name
    )
    return grouping.select("segment_id").distinct().withColumn("segment_name", name)
