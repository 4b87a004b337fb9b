"""Multi-start k-means with seeded initialization, fitted for several values of k at once.

Centroids are sent to the executors, so the points are never shuffled. All runs share one Spark aggregation per
iteration, which sums each cluster's points and samples one point per run with probability proportional to its squared
distance from the nearest centroid. A run with an empty cluster uses the sampled point as that centroid, which handles
both k-means++ initialization and empty-cluster recovery. All other runs update their centroids to the cluster means.
"""

from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cordonlens.config import Clustering
from cordonlens.runtime import union_all

# Centroids keyed by (k, start). An uninitialized centroid has infinite coordinates.
_CentroidsByRun = dict[tuple[int, int], np.ndarray]
_CLUSTER_STATS_SCHEMA = "k int, start int, cluster int, n long, sums array<long>, squares double, wait double, drawn array<double>"


class NotConvergedError(RuntimeError):
    """Raised when cluster assignments are still changing after the maximum number of iterations."""


def kmeans(
    points_df: DataFrame, key: str, features: Sequence[str], config: Clustering
) -> DataFrame:
    """Return one row per point and `k`, with its `cluster` from the run with the lowest within-cluster sum of squares.

    Every run iterates until no point changes cluster. Clusters are numbered from 0, ordered by their centroid's first
    feature. `key` must be unique, and no `k` may exceed the number of distinct points. `points_df` is scanned on every
    iteration.
    """
    vectors_df = points_df.select(
        F.col(key).alias("key"), F.array(*features).cast("array<double>").alias("x")
    )
    num_points, max_abs = vectors_df.agg(
        F.count("*"), F.max(F.array_max(F.transform("x", F.abs)))
    ).first()
    # Sum points as fixed-point integers at this scale so that centroids do not depend on row order.
    scale = 2.0 ** (np.frexp(max_abs)[1] + num_points.bit_length() - 62)
    k_values = sorted(set(config.counts))
    active_runs = {
        (k, start): np.full((k, len(features)), np.inf)
        for k, start in product(k_values, range(config.starts))
    }
    converged_runs = []
    for iteration in range(config.max_passes):
        for (k, start), stats in _compute_cluster_stats(
            vectors_df, active_runs, scale, config, iteration
        ).groupby(["k", "start"]):
            centroids = _update_centroids(active_runs[k, start], stats, scale)
            if np.array_equal(centroids, active_runs.pop((k, start))):
                converged_runs.append(
                    (k, np.float32(stats["squares"].sum()), start, centroids)
                )
            else:
                active_runs[k, start] = centroids
        if not active_runs:
            labels = {
                k: _nearest_cluster(
                    features, min(run for run in converged_runs if run[0] == k)[-1]
                )
                for k in k_values
            }
            return union_all(
                points_df.withColumns({"k": F.lit(k), "cluster": labels[k]})
                for k in k_values
            )
    raise NotConvergedError(
        f"{len(active_runs)} k-means starts had not settled after {config.max_passes} passes"
    )


def with_centroid_distance(
    clustered_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add `cluster_size` and the Euclidean `distance` to the cluster centroid to the output of `kmeans`."""
    means = (F.avg(name).alias(f"mean_{name}") for name in features)
    centroids_df = clustered_df.groupBy("k", "cluster").agg(
        F.count("*").alias("cluster_size"), *means
    )
    sq_dist_expr = " + ".join(f"pow({name} - mean_{name}, 2)" for name in features)
    joined_df = clustered_df.join(centroids_df, ["k", "cluster"])
    return joined_df.selectExpr(
        *clustered_df.columns, "cluster_size", f"sqrt({sq_dist_expr}) AS distance"
    )


def _squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.square(x[:, None, :] - centroids).sum(axis=2)


def _compute_cluster_stats(
    vectors_df: DataFrame,
    runs: _CentroidsByRun,
    scale: float,
    config: Clustering,
    iteration: int,
) -> pd.DataFrame:
    """Aggregate the points of each non-empty cluster in each run.

    Returns the point count (`n`), fixed-point coordinate sums (`sums`), sum of squared distances (`squares`), and a
    sampled point (`drawn`) with its exponential sampling key (`wait`). The point with the smallest key is selected.
    """

    def compute_partial_stats(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.stack(batch["x"])
            variates = np.stack(batch["lots"])
            rows = []
            quantized = np.rint(x / scale).astype(np.int64)
            for (k, start), centroids in runs.items():
                sq_dists = _squared_distances(x, centroids)
                labels = sq_dists.argmin(axis=1)
                min_sq_dists = np.nan_to_num(sq_dists.min(axis=1), posinf=1)
                sample_keys = np.divide(
                    variates[:, start],
                    min_sq_dists,
                    out=np.full(len(x), np.inf),
                    where=min_sq_dists > 0,
                )
                for cluster in np.unique(labels):
                    members = np.flatnonzero(labels == cluster)
                    sampled_idx = members[sample_keys[members].argmin()]
                    totals = (
                        len(members),
                        quantized[members].sum(axis=0),
                        min_sq_dists[members].sum(),
                    )
                    rows.append(
                        (
                            k,
                            start,
                            cluster,
                            *totals,
                            sample_keys[sampled_idx],
                            x[sampled_idx],
                        )
                    )
            yield pd.DataFrame(rows)

    uniform_expr = f"(shiftrightunsigned(xxhash64(key, start, {config.seed}, {iteration}), 12) + 0.5) / pow(2, 52)"
    variates = F.expr(
        f"transform(sequence(1, {config.starts}), start -> -ln({uniform_expr})) AS lots"
    )
    num_features = next(iter(runs.values())).shape[1]
    stats_df = (
        vectors_df.select("x", variates)
        .mapInPandas(compute_partial_stats, _CLUSTER_STATS_SCHEMA)
        .groupBy("k", "start", "cluster")
        .agg(
            F.sum("n").alias("n"),
            F.array(
                *(F.sum(F.col("sums")[axis]) for axis in range(num_features))
            ).alias("sums"),
            F.sum("squares").alias("squares"),
            F.min("wait").alias("wait"),
            F.min_by("drawn", "wait").alias("drawn"),
        )
    )
    return stats_df.toArrow().to_pandas()


def _update_centroids(
    centroids: np.ndarray, stats: pd.DataFrame, scale: float
) -> np.ndarray:
    centroids = centroids.copy()
    has_points = np.isin(np.arange(len(centroids)), stats["cluster"]) & np.isfinite(
        centroids[:, 0]
    )
    if has_points.all():
        centroids[stats["cluster"]] = (
            np.stack(stats["sums"]) * scale / stats["n"].to_numpy()[:, None]
        )
    elif np.isinf(stats["wait"].min()):
        raise ValueError(f"there are fewer than {len(centroids)} distinct points")
    else:
        centroids[has_points.argmin()] = stats["drawn"][stats["wait"].idxmin()]
    return centroids


def _nearest_cluster(features: Sequence[str], centroids: np.ndarray) -> Column:
    sorted_centroids = centroids[np.lexsort(centroids.T[::-1])].tolist()
    sq_dist_exprs = (
        " + ".join(
            f"pow({name} - {coord}D, 2)" for name, coord in zip(features, centroid)
        )
        for centroid in sorted_centroids
    )
    candidates = ", ".join(
        f"struct({expr} AS gap, {cluster} AS cluster)"
        for cluster, expr in enumerate(sq_dist_exprs)
    )
    return F.expr(f"array_min(array({candidates})).cluster")
