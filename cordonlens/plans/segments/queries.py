"""Zone-level KPI changes, clustering on those changes, and reports on the planner-defined segments."""

from pyspark.sql import DataFrame, SparkSession

from cordonlens.jobs import zone_clustering
from cordonlens.operators import segments
from cordonlens.plans.inputs import STUDY, Inputs
from cordonlens.runtime import materialize, new_scratch_path
from cordonlens.sources.schemas import RIDESHARE


def zone_period_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pre-toll and post-toll volume, prices, trip length, speed, pay and wait times per pickup zone."""
    return segments.compute_zone_period_kpis(
        Inputs(spark, data_dir).summary(RIDESHARE), STUDY
    )


def zone_kpi_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pickup zone's toll exposure and its changes in trips, cost, speed, pay and wait times."""
    return Inputs(spark, data_dir).zone_changes()


def citywide_median_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median change in each KPI across zones."""
    return segments.citywide_medians(zone_kpi_changes(spark, data_dir))


def scale_zone_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the zone-level KPI changes for clustering."""
    return segments.standardize_changes(zone_kpi_changes(spark, data_dir))


def cluster_zones_fixed_k(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Assign zones to `k` clusters and compute each zone's distance to its centroid."""
    return segments.cluster_with_fixed_k(zone_kpi_changes(spark, data_dir), STUDY, k)


def choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inertia and silhouette score of each candidate cluster count, with the best one flagged."""
    return segments.cluster_zones(zone_kpi_changes(spark, data_dir), STUDY).scores


def learned_cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each learned cluster by size, volume and typical KPI changes, to help label it."""
    changes = materialize(zone_kpi_changes(spark, data_dir))
    assignments = segments.as_grouping(segments.cluster_zones(changes, STUDY).zones)
    return segments.profile_segments(
        changes, assignments, zone_clustering.cluster_names(assignments)
    )


def _run_zone_study(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    summary_dir = Inputs(spark, data_dir).store_summary(RIDESHARE)
    return zone_clustering.run(
        spark, summary_dir, data_dir, new_scratch_path(spark, "results"), STUDY
    )


def run_zone_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the zone clustering job and return each zone's KPI changes and cluster assignment."""
    return _run_zone_study(spark, data_dir)["zone_clusters"]


def learned_cluster_area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the zone clustering job and return zone counts per learned cluster and area."""
    return _run_zone_study(spark, data_dir)["cluster_areas"]


def learned_cluster_busiest_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the zone clustering job and return the five busiest zones of each learned cluster, to help label it."""
    return _run_zone_study(spark, data_dir)["cluster_busiest_zones"]


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's silhouette score for its segment, using KPI changes as features."""
    inputs = Inputs(spark, data_dir)
    return segments.compute_grouping_silhouette(
        inputs.zone_changes(), inputs.zones.segments
    )


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each segment by size, volume and typical KPI changes."""
    inputs = Inputs(spark, data_dir)
    return segments.profile_segments(
        inputs.zone_changes(), inputs.zones.segments, inputs.zones.segment_names
    )


def segment_area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count zones per segment and area."""
    inputs = Inputs(spark, data_dir)
    return segments.count_zones_by_area(inputs.zone_changes(), inputs.zones.segments)


def busiest_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five busiest zones of each segment."""
    inputs = Inputs(spark, data_dir)
    return segments.get_busiest_zones(inputs.zone_changes(), inputs.zones.segments)
