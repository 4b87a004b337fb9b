"""A fitted additive ensemble of regression trees, evaluated on DataFrame columns in Arrow batches."""

import json
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cordonlens.runtime import repartition_by_cores

# Gauss-Legendre points and weights keyed by tree depth, exact for polynomials of degree less than that depth.
_QUADRATURE = {
    depth: np.polynomial.legendre.leggauss((depth + 1) // 2) for depth in range(1, 9)
}

# Computing SHAP values takes several array operations per tree node, so amortize their overhead over this many rows.
_SHAP_BATCH_ROWS = 1 << 16


def feature_values(features: Sequence[str]) -> list[Column]:
    """Cast features to single precision and replace nulls and NaNs with a sentinel below any valid value.

    Single precision drops the low-order bits of a sum, which depend on row order, so fits are reproducible.
    """
    return [
        F.expr(f"coalesce(nanvl(float({name}), NULL), float(-3e38)) AS {name}")
        for name in features
    ]


class Trees(NamedTuple):
    """Complete binary trees of equal depth, stored as one tree per row of each array.

    Node n has children 2n + 1 and 2n + 2, and routes a row right if its `feature` exceeds the `threshold`; an
    infinite threshold means no split. `value` and `cover` hold each leaf's output and training row count.
    """

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    @classmethod
    def blank(cls, num_trees: int, depth: int) -> "Trees":
        node_shape = (num_trees, 2**depth - 1)
        leaf_shape = (num_trees, 2**depth)
        return cls(
            np.zeros(node_shape, np.int64),
            np.full(node_shape, np.inf),
            np.zeros(leaf_shape),
            np.zeros(leaf_shape),
        )

    @property
    def depth(self) -> int:
        return self.feature.shape[1].bit_length()


class Forest:
    """A tree ensemble and its feature names.

    The trees are broadcast. At about 32 bytes per leaf, their size depends on the hyperparameters, not the data volume.
    """

    def __init__(self, spark: SparkSession, features: Sequence[str], trees: Trees):
        self.features = features
        self.trees = trees
        self._arrays = spark.sparkContext.broadcast(tuple(trees))

    @classmethod
    def from_json(cls, spark: SparkSession, json_str: str) -> "Forest":
        payload = json.loads(json_str)
        return cls(
            spark,
            payload["features"],
            Trees(*(np.array(payload[name]) for name in Trees._fields)),
        )

    def to_json(self) -> str:
        arrays = {name: array.tolist() for name, array in self.trees._asdict().items()}
        return json.dumps({"features": list(self.features), **arrays})

    def covering(self, train_df: DataFrame) -> "Forest":
        """Return a copy with each leaf's `cover` recomputed from all of `train_df` instead of its tree's subsample.

        Rows with identical features reach the same leaves, so they are pre-aggregated and traverse the trees once.
        """
        broadcast_trees = self._arrays

        def count_leaf_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            trees = Trees(*broadcast_trees.value)
            counts = np.zeros(trees.cover.shape, np.int64)
            for batch in batches:
                weights = batch.pop("_copies").to_numpy(np.float64)
                for tree_idx, leaf_ids in enumerate(
                    _leaves(trees, batch.to_numpy(np.float64))
                ):
                    counts[tree_idx] += np.bincount(
                        leaf_ids, weights, counts.shape[1]
                    ).astype(np.int64)
            yield pd.DataFrame(
                {"leaf": np.flatnonzero(counts), "rows": counts[counts > 0]}
            )

        distinct_df = train_df.groupBy(*feature_values(self.features)).agg(
            F.expr("count(*) AS _copies")
        )
        counts_df = repartition_by_cores(distinct_df, *self.features).mapInPandas(
            count_leaf_rows, "leaf long, rows long"
        )
        leaf_ids, totals = counts_df.groupBy("leaf").sum("rows").toArrow().columns
        cover = np.zeros(self.trees.cover.shape)
        cover.flat[leaf_ids.to_numpy()] = totals.to_numpy()
        return Forest(
            train_df.sparkSession, self.features, self.trees._replace(cover=cover)
        )

    @property
    def base_value(self) -> float:
        """The expected model output when no feature is known."""
        return float(
            np.average(self.trees.value, weights=self.trees.cover, axis=1).sum()
        )

    def prediction(self) -> Column:
        """Return a column of predictions. Each batch is deduplicated by feature values before traversing the trees."""
        broadcast_trees = self._arrays

        @F.pandas_udf("double")
        def predict(batch: pd.DataFrame) -> pd.Series:
            unique_rows, inverse_idx = _deduplicate_rows(batch)
            return pd.Series(
                _predict(Trees(*broadcast_trees.value), unique_rows)[inverse_idx]
            )

        return predict(F.struct(*feature_values(self.features)))

    def shapley_values(self) -> Column:
        """Return an array column of exact per-feature SHAP values, which sum to the prediction minus `base_value`.

        An absent feature is marginalized by weighting a split's branches by training row count (Lundberg et al. 2020).
        """
        broadcast_trees = self._arrays
        num_features = len(self.features)

        @F.pandas_udf("array<double>")
        def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
            trees = Trees(*broadcast_trees.value)
            tables = [
                _build_shap_table(feature, value, cover, num_features)
                for feature, _, value, cover in zip(*trees)
            ]
            for batch in _coalesce_batches(batches, _SHAP_BATCH_ROWS):
                unique_rows, inverse_idx = _deduplicate_rows(batch)
                yield pd.Series(list(_look_up(trees, tables, unique_rows)[inverse_idx]))

        return explain(F.struct(*feature_values(self.features)))


def _coalesce_batches(
    batches: Iterator[pd.DataFrame], min_rows: int
) -> Iterator[pd.DataFrame]:
    """Concatenate consecutive batches until they reach `min_rows` rows, preserving order. The last may be smaller."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= min_rows:
            yield pd.concat(buffer)
            buffer, num_rows = [], 0
    if buffer:
        yield pd.concat(buffer)


def _deduplicate_rows(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique rows and each input row's index into them. Rows are compared as bytes, which sort faster."""
    x = np.ascontiguousarray(batch.to_numpy(np.float64))
    _, first_idx, inverse_idx = np.unique(
        x.view(f"V{x.itemsize * x.shape[1]}"), return_index=True, return_inverse=True
    )
    return x[first_idx], inverse_idx.ravel()


def _leaves(trees: Trees, x: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the leaf index of every row, one array per tree."""
    flat_x = x.ravel()
    row_offsets = np.arange(len(x)) * x.shape[1]
    for feature, threshold in zip(trees.feature, trees.threshold):
        node = np.zeros(len(x), np.int64)
        for _ in range(trees.depth):
            node = (
                2 * node + 1 + (flat_x[row_offsets + feature[node]] > threshold[node])
            )
        yield node - len(feature)


def _predict(trees: Trees, x: np.ndarray) -> np.ndarray:
    return sum(
        value[leaf_ids] for value, leaf_ids in zip(trees.value, _leaves(trees, x))
    )


def _build_shap_table(
    feature: np.ndarray, value: np.ndarray, cover: np.ndarray, num_features: int
) -> np.ndarray:
    """Build one tree's SHAP lookup table, indexed by sibling leaf pair, feature and decisions at the pair's ancestors.

    A leaf's value function is a product with one factor per feature on its path: whether the row `matches` the path if
    the feature is known, and the fraction of training rows that follow it (`cover_ratio`) otherwise. The Shapley value
    of such a product is the integral of a polynomial (Owen 1972), which Gauss-Legendre quadrature computes exactly.
    """
    depth = len(feature).bit_length()
    leaf_ids = np.arange(2**depth)
    steps = np.arange(depth)

    # Indexed by (leaf, step). The bits of a leaf index encode its path from the root, with 1 for right.
    path_features = feature[2**steps - 1 + (leaf_ids[:, None] >> (depth - steps))]
    step_bits = 1 << (depth - 1 - steps)
    node_cover = np.stack(
        [
            cover.reshape(2**d, -1).sum(axis=1).repeat(2 ** (depth - d))
            for d in range(depth + 1)
        ],
        axis=1,
    )
    goes_left = ((leaf_ids[:, None] & step_bits) == 0).astype(float)
    step_ratio = np.divide(
        node_cover[:, 1:],
        node_cover[:, :-1],
        out=goes_left,
        where=node_cover[:, :-1] > 0,
    )

    # Merge repeated splits on a feature into one factor at its first step; its later steps get a factor of 1.
    same_feature = path_features[:, :, None] == path_features[:, None, :]
    same_feature &= (same_feature.argmax(axis=2) == steps)[:, :, None]
    cover_ratio = (
        np.where(same_feature, step_ratio[:, None, :], 1).prod(axis=2).T[:, :, None]
    )
    matches = (
        (leaf_ids[:, None] ^ leaf_ids) & (same_feature @ step_bits).T[:, :, None]
    ) == 0

    # Indexed by (step, leaf, split decisions).
    delta = matches - cover_ratio
    integral = np.zeros(matches.shape)
    for point, weight in zip(*_QUADRATURE[depth]):
        factors = cover_ratio + delta * (point + 1) / 2
        integral += (
            weight / 2 * factors.prod(axis=0) / np.where(factors > 0, factors, 1)
        )
    by_feature = np.eye(num_features)[path_features].transpose(0, 2, 1) @ (
        value[:, None] * delta * integral
    ).transpose(1, 0, 2)
    return by_feature[0::2] + by_feature[1::2]


def _look_up(trees: Trees, tables: Sequence[np.ndarray], x: np.ndarray) -> np.ndarray:
    """Sum the SHAP table entries selected by each row's split decisions over all trees and leaf pairs."""
    columns = np.ascontiguousarray(x.T)
    shap_values = np.zeros(columns.shape)
    for feature, threshold, table in zip(trees.feature, trees.threshold, tables):
        decisions = []
        for node in range(len(feature)):
            goes_right = (columns[feature[node]] > threshold[node]).view(np.uint8)
            decisions.append(
                2 * decisions[(node - 1) // 2] + goes_right if node else goes_right
            )
        pair_decisions = decisions[-len(table) :]
        for pair_idx, feature_idx in zip(*np.nonzero(table.any(axis=2))):
            shap_values[feature_idx] += table[pair_idx, feature_idx].take(
                pair_decisions[pair_idx], mode="wrap"
            )
    return shap_values.T
