"""Zone-level KPI changes, clustering and segment reports.

A zone grouping is a DataFrame mapping `locationid` to `segment_id`. It can be maintained manually or learned by
`cluster_zones`; the reports here and the demand and financial models accept either.
"""

import logging
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cordonlens.config import Study
from cordonlens.functions.numeric import percent_of
from cordonlens.models.kmeans import kmeans, with_centroid_distance
from cordonlens.models.scaling import winsorized_z_scores
from cordonlens.models.silhouette import compute_silhouette_scores
from cordonlens.operators.summary import (
    CHANGE_COLUMNS,
    filter_matched_periods,
    compute_kpi_changes,
    compute_kpis,
    filter_by_companies,
)
from cordonlens.operators.zones import join_zones
from cordonlens.runtime import broadcast_if_small, materialize, union_all

SCALED_COLUMNS = tuple(f"z_{name}" for name in CHANGE_COLUMNS)

_log = logging.getLogger(__name__)


class ZoneClusters(NamedTuple):
    """Clustering result: zone KPI changes with a `cluster` label, and evaluation scores for each candidate k."""

    zones: DataFrame
    scores: DataFrame


def compute_zone_period_kpis(summary: DataFrame, study: Study) -> DataFrame:
    """Compute the focal company's KPI levels underlying `zone_changes`, for every pickup zone and `period`."""
    matched = filter_matched_periods(
        filter_by_companies(summary, study.focal_company), study.zone_periods
    )
    return compute_kpis(
        matched,
        F.expr("pu_zone AS locationid"),
        F.expr("if(is_before, 'before', 'after') AS period"),
    )


def zone_changes(summary: DataFrame, zone_dim: DataFrame, study: Study) -> DataFrame:
    """Compute the focal company's five KPI changes for each pickup zone with enough trips for stable percentages.

    `toll_exposure_pct` is the percentage of a zone's post-period trips that were tolled. It helps interpret clusters
    but is never used as a clustering feature.
    """
    changes = compute_kpi_changes(
        filter_by_companies(summary, study.focal_company), study.zone_periods, "pu_zone"
    )
    eligible = changes.where(F.col("trips_before") >= study.min_zone_trips).dropna(
        subset=CHANGE_COLUMNS
    )
    return join_zones(eligible, zone_dim, how="left").select(
        F.col("pu_zone").alias("locationid"),
        F.col("trips_before").alias("trips_2024"),
        *CHANGE_COLUMNS,
        percent_of("tolled_trips_after", "trips_after").alias("toll_exposure_pct"),
        "borough",
        "zone_name",
        "area",
    )


def citywide_medians(changes: DataFrame) -> DataFrame:
    """Return a single row with the zone count and the median change in each KPI."""
    return changes.selectExpr(
        "count(*) AS zones", *(f"median({name}) AS {name}" for name in CHANGE_COLUMNS)
    )


def standardize_changes(changes: DataFrame) -> DataFrame:
    """Convert each zone's five KPI changes to z-scores, winsorized to limit the influence of outliers."""
    return winsorized_z_scores(changes, "locationid", CHANGE_COLUMNS)


def _count_distinct_points(scaled: DataFrame) -> int:
    return scaled.select(*SCALED_COLUMNS).distinct().count()


def _run_kmeans(scaled: DataFrame, k_values: list[int], study: Study) -> DataFrame:
    """Run k-means for each candidate k and return one row per zone and `k`, with its `cluster` label."""
    if not k_values:
        _log.warning(
            "too few zones with at least %d trips to form clusters",
            study.min_zone_trips,
        )
        return scaled.selectExpr("*", "0 AS k", "0 AS cluster").where("false")
    return materialize(
        kmeans(
            scaled,
            "locationid",
            SCALED_COLUMNS,
            replace(study.clustering, counts=tuple(k_values)),
        )
    )


def cluster_with_fixed_k(changes: DataFrame, study: Study, k: int) -> DataFrame:
    """Assign zones to `k` clusters, capped at the number of distinct points, and compute their centroid distances."""
    scaled = materialize(standardize_changes(changes))
    capped_k = min(k, _count_distinct_points(scaled))
    members = with_centroid_distance(
        _run_kmeans(scaled, [capped_k] if capped_k else [], study), SCALED_COLUMNS
    )
    return members.select("locationid", "cluster", "cluster_size", "distance")


def cluster_zones(
    changes: DataFrame, study: Study, k: int | None = None
) -> ZoneClusters:
    """Cluster zones by their KPI changes. The returned `zones` DataFrame re-evaluates `changes`.

    Unless `k` is given, the candidate with the highest mean silhouette score is selected, with ties broken by the
    smaller k. If there are too few zones for any configured candidate, `cluster` is null.
    """
    scaled = materialize(standardize_changes(changes))
    n_distinct = _count_distinct_points(scaled)
    if k is not None and not 1 <= k <= n_distinct:
        raise ValueError(f"cannot form {k} clusters from {n_distinct} distinct zones")
    k_values = [
        count for count in study.clustering.counts if count < n_distinct and count != k
    ] + ([k] if k else [])
    clustered = _run_kmeans(scaled, k_values, study)

    variance = " + ".join(f"var_pop({name})" for name in SCALED_COLUMNS)
    wcss = clustered.groupBy("k", "cluster").agg(
        F.expr("count(*) AS zones"), F.expr(f"count(*) * ({variance}) AS ss")
    )
    scores = materialize(
        union_all(
            [
                wcss,
                compute_silhouette_scores(
                    clustered, "locationid", SCALED_COLUMNS, "cluster", by=["k"]
                ),
            ]
        )
        .groupBy("k")
        .agg(
            F.expr("sum(zones) AS zones"),
            F.expr("sum(ss) AS inertia"),
            F.expr("avg(silhouette) AS silhouette"),
        )
    )
    if k is None and k_values:
        k = scores.orderBy(F.desc("silhouette"), "k").first().k
    is_chosen = F.col("k").eqNullSafe(k)
    labels = clustered.where(is_chosen).select("locationid", "cluster")
    return ZoneClusters(
        changes.join(labels, "locationid", "left"),
        scores.withColumn("chosen", is_chosen),
    )


def as_grouping(clustered_zones: DataFrame) -> DataFrame:
    """Convert cluster assignments to a zone grouping."""
    return clustered_zones.where("cluster IS NOT NULL").selectExpr(
        "locationid", "bigint(cluster) AS segment_id"
    )


def with_segment_name(df: DataFrame, segment_names: DataFrame) -> DataFrame:
    """Add `segment_name` by joining on `segment_id`. Unmatched rows get null."""
    return df.join(broadcast_if_small(segment_names), "segment_id", "left")


def compute_grouping_silhouette(changes: DataFrame, grouping: DataFrame) -> DataFrame:
    """Compute the silhouette score of each zone in the grouping from its standardized KPI changes."""
    points = materialize(
        join_zones(standardize_changes(changes), grouping, "locationid")
    )
    return compute_silhouette_scores(points, "locationid", SCALED_COLUMNS, "segment_id")


def profile_segments(
    changes: DataFrame, grouping: DataFrame, segment_names: DataFrame
) -> DataFrame:
    """Compute each segment's zone count, pre-period trips in millions and median KPI changes before winsorization."""
    measures = {"zones": "count(*)", "trips_2024_m": "sum(trips_2024) / 1e6"}
    measures |= {
        name: f"median({name})" for name in (*CHANGE_COLUMNS, "toll_exposure_pct")
    }
    members = join_zones(changes, grouping, "locationid")
    profile = members.groupBy("segment_id").agg(
        *(F.expr(f"{formula} AS {name}") for name, formula in measures.items())
    )
    return with_segment_name(profile, segment_names).selectExpr(
        "segment_id", "segment_name", *measures
    )


def collect_zones_by_area(members: DataFrame, group_col: str) -> DataFrame:
    """Return the zone count and IDs for every combination of observed group and area, including empty combinations."""
    members = materialize(members.select(group_col, "area", "locationid").dropna())
    groups = (
        members.select(group_col)
        .distinct()
        .withColumn("areas", members.agg(F.collect_set("area")).scalar())
    )
    grouped = union_all(
        [members, groups.selectExpr(group_col, "explode(areas) AS area")]
    ).groupBy(group_col, "area")
    return grouped.agg(
        F.expr("count(locationid) AS zones"),
        F.expr("sort_array(collect_list(locationid)) AS zone_ids"),
    )


def count_zones_by_area(changes: DataFrame, grouping: DataFrame) -> DataFrame:
    """Count zones for every combination of observed segment and area, including zero counts."""
    return collect_zones_by_area(
        join_zones(changes, grouping, "locationid"), "segment_id"
    ).drop("zone_ids")


def collect_zones_by_volume(
    members: DataFrame, group_col: str, top_n: int = 5
) -> DataFrame:
    """Return the count, pre-period trips and names of each group's `top_n` zones, plus all zone IDs, busiest first."""
    volume_window = Window.partitionBy(group_col).orderBy(
        F.desc("trips_2024"), "locationid"
    )
    top_n_filter = f"FILTER (WHERE place <= {top_n})"
    return (
        members.dropna(subset=group_col)
        .withColumn("place", F.row_number().over(volume_window))
        .groupBy(group_col)
        .agg(
            F.expr(f"int(count(*) {top_n_filter}) AS zones"),
            F.expr(f"sum(trips_2024) {top_n_filter} AS trips_2024"),
            F.expr(
                f"sort_array(collect_list(struct(place, zone_name)) {top_n_filter}).zone_name AS zone_names"
            ),
            F.expr(
                "sort_array(collect_list(struct(place, locationid))).locationid AS member_ids"
            ),
        )
        .withColumn("zone_names", F.array_join("zone_names", ", "))
    )


def get_busiest_zones(
    changes: DataFrame, grouping: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the count, pre-period trips and names of each segment's `top_n` zones, busiest first."""
    return collect_zones_by_volume(
        join_zones(changes, grouping, "locationid"), "segment_id", top_n
    ).drop("member_ids")
