"""Exact silhouette scores with non-squared Euclidean distance (Rousseeuw 1987), which MLlib does not offer.

The score needs all pairwise distances, but pairs are never materialized as rows. Points are hashed into blocks of
bounded size. Each task compares two blocks and emits only the sum of distances from each point to each cluster.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_POINTS = 2_000


def compute_silhouette_scores(
    points_df: DataFrame,
    key: str,
    features: Sequence[str],
    cluster_col: str,
    by: Sequence[str] = (),
    block_points: int = BLOCK_POINTS,
) -> DataFrame:
    """Compute each point's silhouette score within its `by` group. `points_df` is scanned twice.

    `own_distance` is the mean intra-cluster distance, and `other_distance` is the mean distance to the nearest other
    cluster. `silhouette` is null if there is no other cluster, and otherwise 0 for a point in a singleton cluster.
    """
    num_blocks = max(1, math.ceil(points_df.count() / block_points))
    id_cols, features, dtypes = (
        [*by, key, cluster_col],
        list(features),
        dict(points_df.dtypes),
    )

    def sum_distances(group_key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        *_, low, high = group_key
        sums = []
        for source_block, target_block in {(low, high), (high, low)}:
            sources, targets = (
                pdf[pdf["block"] == source_block],
                pdf[pdf["block"] == target_block],
            )
            for target_cluster, members in targets.groupby(cluster_col):
                diffs = (
                    np.subtract.outer(
                        sources[name].to_numpy(), members[name].to_numpy()
                    )
                    for name in features
                )
                total = np.sqrt(sum(map(np.square, diffs))).sum(axis=1)
                sums.append(
                    sources[id_cols].assign(
                        other=target_cluster, total=total, members=len(members)
                    )
                )
        return pd.concat(sums) if sums else pd.DataFrame()

    id_schema = ", ".join(f"{name} {dtypes[name]}" for name in id_cols)
    score_expr = "try_divide(other_distance - own_distance, greatest(own_distance, other_distance))"
    return (
        points_df.selectExpr(
            *id_cols, *features, f"pmod(xxhash64({key}), {num_blocks}) AS block"
        )
        .selectExpr("*", f"explode(sequence(0, {num_blocks - 1})) AS partner")
        .selectExpr(
            "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
        )
        .groupBy(*by, "low", "high")
        .applyInPandas(
            sum_distances,
            f"{id_schema}, other {dtypes[cluster_col]}, total double, members long",
        )
        .repartition(key)
        .groupBy(*id_cols, "other")
        .agg(
            F.expr(
                f"try_divide(sum(total), sum(members) - int(other = {cluster_col})) AS distance"
            )
        )
        .groupBy(*id_cols)
        .agg(
            F.expr(
                f"max(distance) FILTER (WHERE other = {cluster_col}) AS own_distance"
            ),
            F.expr(
                f"min(distance) FILTER (WHERE other != {cluster_col}) AS other_distance"
            ),
        )
        .selectExpr(
            "*", f"nvl2(other_distance, coalesce({score_expr}, 0), NULL) AS silhouette"
        )
    )
