"""Test feature scaling, k-means, silhouette scores and zone clustering on synthetic points."""

from itertools import product

import numpy as np
import pandas as pd
import pytest

from cordonlens import Clustering, Study
from cordonlens.models.kmeans import NotConvergedError, kmeans, with_centroid_distance
from cordonlens.models.scaling import winsorized_z_scores
from cordonlens.models.silhouette import compute_silhouette_scores
from cordonlens.operators import segments
from cordonlens.operators.summary import CHANGE_COLUMNS
from cordonlens.plans.segments import queries
from tests.compare import as_pandas, values

FEATURES = list(CHANGE_COLUMNS)


def make_feature_frame(x) -> pd.DataFrame:
    return (
        pd.DataFrame(np.asarray(x, float), columns=FEATURES)
        .rename_axis("locationid")
        .reset_index()
    )


def make_blobs() -> pd.DataFrame:
    """Generate four well-separated clusters, numbered in ascending order of the first feature."""
    rng = np.random.default_rng(0)
    labels = np.repeat(range(4), [30, 10, 25, 15])
    centroids = np.column_stack([np.arange(4) * 10, np.eye(4) * 20])
    return make_feature_frame(
        centroids[labels] + rng.normal(size=(len(labels), 5))
    ).assign(blob=labels)


def reference_silhouette_scores(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
    scores = []
    for point, label in zip(x, labels):
        distances, in_cluster = np.linalg.norm(x - point, axis=1), labels == label
        nearest_dist = min(
            distances[labels == other].mean() for other in set(labels) - {label}
        )
        intra_dist = (
            distances[in_cluster].sum() / (in_cluster.sum() - 1)
            if in_cluster.sum() > 1
            else nearest_dist
        )
        scores.append((nearest_dist - intra_dist) / max(nearest_dist, intra_dist))
    return np.array(scores)


def estimate_min_inertia(x: np.ndarray, k: int) -> float:
    """Approximate the optimal inertia with the best of many random restarts of Lloyd's algorithm."""
    rng, inertias = np.random.default_rng(k), []
    for _ in range(200):
        centroids = rng.choice(x, k, replace=False)
        for _ in range(20):
            distances = np.square(x[:, None] - centroids).sum(axis=2)
            labels = distances.argmin(axis=1)
            centroids = np.stack(
                [x[labels == cluster].mean(axis=0) for cluster in np.unique(labels)]
            )
        inertias.append(distances.min(axis=1).sum())
    return min(inertias)


def test_features_are_winsorized_then_standardized(spark):
    df = spark.createDataFrame(
        pd.DataFrame({"id": range(6), "a": [1.0, 2, 4, 8, 16, 32], "b": 0.1})
    )
    scaled = as_pandas(winsorized_z_scores(df, "id", ["a", "b"]).orderBy("id"))
    clipped = np.array([1.05, 2, 4, 8, 16, 31.2])
    assert scaled["z_a"].to_numpy() == pytest.approx(
        (clipped - clipped.mean()) / clipped.std()
    )
    assert (scaled["z_b"] == 0).all()


def test_true_clusters_are_recovered_and_numbered_in_order(spark):
    settings = Clustering(counts=(1, 4), starts=3)
    clustered = as_pandas(
        kmeans(spark.createDataFrame(make_blobs()), "locationid", FEATURES, settings)
    )
    assert len(clustered) == 2 * len(make_blobs())
    assert (
        clustered["cluster"] == clustered["blob"].where(clustered["k"] == 4, 0)
    ).all()


def test_best_restart_reaches_minimum_inertia(spark):
    x = np.random.default_rng(1).normal(size=(8, 5))
    assignments = map(np.array, product(range(3), repeat=len(x)))
    optimum = min(
        sum(x[g == c].var(axis=0).sum() * (g == c).sum() for c in set(g))
        for g in assignments
    )
    clustered_df = kmeans(
        spark.createDataFrame(make_feature_frame(x)),
        "locationid",
        FEATURES,
        Clustering(counts=(3,)),
    )
    assert np.square(
        values(with_centroid_distance(clustered_df, FEATURES), "distance")
    ).sum() == pytest.approx(optimum)


def test_kmeans_raises_on_non_convergence_or_too_few_points(spark):
    points_df = spark.createDataFrame(make_blobs())
    with pytest.raises(NotConvergedError):
        kmeans(points_df, "locationid", FEATURES, Clustering(counts=(2,), max_passes=3))
    with pytest.raises(ValueError, match="distinct points"):
        kmeans(
            points_df.where("locationid < 2"),
            "locationid",
            FEATURES,
            Clustering(counts=(3,)),
        )


@pytest.mark.parametrize("block_points", [1000, 7, 2])
def test_silhouette_scores_are_exact_for_any_block_size(spark, block_points):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(30, 5))
    labels = np.append(rng.integers(0, 3, 29), 9)
    x[1] = x[0]
    points_df = spark.createDataFrame(make_feature_frame(x).assign(label=labels))
    scores_df = compute_silhouette_scores(
        points_df, "locationid", FEATURES, "label", block_points=block_points
    ).orderBy("locationid")
    assert values(scores_df, "silhouette") == pytest.approx(
        reference_silhouette_scores(x, labels)
    )


@pytest.mark.parametrize(
    "labels, expected", [([0, 0, 0, 0], None), ([0, 0, 1, 1], 0.0)]
)
def test_silhouette_scores_for_identical_points(spark, labels, expected):
    points_df = spark.createDataFrame(
        make_feature_frame(np.ones((4, 5))).assign(label=labels)
    )
    assert (
        values(
            compute_silhouette_scores(points_df, "locationid", FEATURES, "label"),
            "silhouette",
        )
        == [expected] * 4
    )


def test_selects_true_cluster_count_unless_overridden(spark):
    changes_df = spark.createDataFrame(make_blobs())
    automatic = segments.cluster_zones(changes_df, Study())
    fixed = segments.cluster_zones(changes_df, Study(), k=2)
    assert values(automatic.scores.where("chosen"), "k") == [4]
    assert automatic.zones.where("cluster = blob").count() == len(make_blobs())
    assert values(fixed.scores.where("chosen"), "k") == [2]
    assert set(values(fixed.zones, "cluster")) == {0, 1}


def test_too_few_distinct_zones(spark):
    changes_df = spark.createDataFrame(
        make_feature_frame(np.repeat(np.eye(5)[:3], 4, axis=0))
    )
    clusters = segments.cluster_zones(changes_df, Study())
    assert (
        clusters.scores.isEmpty() and values(clusters.zones, "cluster") == [None] * 12
    )
    assert set(
        values(segments.cluster_with_fixed_k(changes_df, Study(), k=4), "cluster")
    ) == {0, 1, 2}
    assert segments.cluster_with_fixed_k(changes_df.limit(0), Study(), k=4).isEmpty()
    with pytest.raises(ValueError, match="3 distinct zones"):
        segments.cluster_zones(changes_df, Study(), k=4)
