"""Test boosted trees and their Shapley values against brute-force references and held-out data."""

from dataclasses import replace
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pytest

from cordonlens import Boosting
from cordonlens.models import boosting
from cordonlens.models.boosting import fit_forest, fit_forest_cached
from cordonlens.models.forest import Forest, _leaves, _look_up
from tests.compare import as_pandas

FEATURES = ("hour", "size", "kind", "constant")
SETTINGS = Boosting(trees=12, depth=4, rate=0.5)


def make_synthetic_rows(count: int, seed: int) -> pd.DataFrame:
    """Generate rows whose label has a nonlinear term, an interaction and a separate offset for null `size`."""
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(
        {"hour": rng.integers(0, 24, count), "size": rng.integers(0, 40, count) / 40}
    )
    pdf = pdf.assign(kind=rng.integers(0, 3, count), constant=1)
    pdf.loc[rng.random(count) < 0.1, "size"] = None
    signal = np.sin(pdf["hour"] / 4) + (pdf["kind"] * pdf["size"]).fillna(-1)
    return pdf.assign(y=signal + rng.normal(0, 0.1, count))


def fit(spark, pdf: pd.DataFrame, settings=SETTINGS):
    return fit_forest(spark.createDataFrame(pdf), FEATURES, "y", settings)


def score(spark, forest, pdf: pd.DataFrame) -> pd.DataFrame:
    columns = {"prediction": forest.prediction(), "shap": forest.shapley_values()}
    return as_pandas(spark.createDataFrame(pdf).coalesce(2).withColumns(columns))


@pytest.fixture(scope="module")
def forest(spark):
    return fit(spark, make_synthetic_rows(3000, seed=1))


@pytest.fixture
def walked(spark, forest, monkeypatch):
    """Return an accumulator counting the rows that traverse the trees after `forest` is fitted."""
    counter = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        "cordonlens.models.forest._leaves",
        lambda trees, x: counter.add(len(x)) or _leaves(trees, x),
    )
    return counter


def trees_equal(left: Forest, right: Forest) -> bool:
    return all(np.array_equal(a, b) for a, b in zip(left.trees, right.trees))


def conditional_expectation(trees, x: np.ndarray, known_features: tuple) -> float:
    """Return the expected prediction given `known_features`, weighting other splits by training row count."""

    def traverse(tree: int, node: int) -> tuple[float, float]:
        if (leaf := node - trees.feature.shape[1]) >= 0:
            return trees.value[tree, leaf], trees.cover[tree, leaf]
        outputs, covers = zip(
            traverse(tree, 2 * node + 1), traverse(tree, 2 * node + 2)
        )
        if trees.feature[tree, node] in known_features:
            return outputs[
                int(x[trees.feature[tree, node]] > trees.threshold[tree, node])
            ], sum(covers)
        return (
            np.dot(outputs, covers) / sum(covers) if sum(covers) else outputs[0]
        ), sum(covers)

    return sum(traverse(tree, 0)[0] for tree in range(len(trees.value)))


def brute_force_shapley_values(trees, x: np.ndarray) -> list[float]:
    features = range(len(x))
    values = {
        subset: conditional_expectation(trees, x, subset)
        for n in range(len(x) + 1)
        for subset in combinations(features, n)
    }
    return [
        sum(
            (values[tuple(sorted((*subset, feature)))] - values[subset])
            / len(x)
            / comb(len(x) - 1, len(subset))
            for subset in values
            if feature not in subset
        )
        for feature in features
    ]


def test_held_out_prediction_error_is_low(spark, forest):
    scored = score(spark, forest, make_synthetic_rows(1000, seed=2))
    assert ((scored["y"] - scored["prediction"]) ** 2).mean() < 0.04 * scored["y"].var()


def test_shapley_values_match_brute_force(spark, forest):
    scored = score(spark, forest, make_synthetic_rows(12, seed=3))
    inputs = scored[list(FEATURES)].fillna(-np.inf).to_numpy(np.float32)
    assert forest.base_value == pytest.approx(
        conditional_expectation(forest.trees, inputs[0], ())
    )
    for x, shap, prediction in zip(inputs, scored["shap"], scored["prediction"]):
        assert shap == pytest.approx(
            brute_force_shapley_values(forest.trees, x), abs=1e-10
        )
        assert forest.base_value + shap.sum() == pytest.approx(prediction, abs=1e-10)
        assert shap[FEATURES.index("constant")] == 0


@pytest.mark.parametrize("depth", [1, 5, 8])
def test_shapley_values_are_exact_at_any_depth(spark, depth):
    forest = fit(
        spark,
        make_synthetic_rows(400, seed=4),
        Boosting(trees=3, depth=depth, rate=0.5),
    )
    scored = score(spark, forest, make_synthetic_rows(5, seed=5))
    for x, shap in zip(
        scored[list(FEATURES)].fillna(-np.inf).to_numpy(np.float32), scored["shap"]
    ):
        assert shap == pytest.approx(
            brute_force_shapley_values(forest.trees, x), abs=1e-10
        )


def test_trees_match_exhaustive_search_without_sampling(spark):
    pdf = make_synthetic_rows(300, seed=6)
    x = pdf[list(FEATURES)].fillna(-1).to_numpy()

    def fit_predict_tree(
        node_mask: np.ndarray, residual: np.ndarray, depth: int
    ) -> np.ndarray:
        def score_node(mask: np.ndarray) -> float:
            return residual[mask].sum() ** 2 / max(1, mask.sum())

        splits = [
            (node_mask & (col <= value), node_mask & (col > value))
            for col in x.T
            for value in np.unique(col)
        ]
        best_split = max(splits, key=lambda split: sum(map(score_node, split)))
        if depth and sum(map(score_node, best_split)) > score_node(node_mask) + 1e-6:
            return sum(
                fit_predict_tree(child_mask, residual, depth - 1)
                for child_mask in best_split
            )
        return node_mask * residual[node_mask].mean()

    expected = np.zeros(len(pdf))
    for rate in (1, 0.5, 0.5, 0.5):
        expected += rate * fit_predict_tree(
            np.ones(len(pdf), bool), pdf["y"].to_numpy() - expected, depth=3
        )
    forest = fit(
        spark, pdf, Boosting(trees=4, depth=3, rate=0.5, row_share=1, column_share=1)
    )
    scored = score(spark, forest, pdf.assign(expected=expected))
    assert scored["prediction"].to_numpy() == pytest.approx(
        scored["expected"].to_numpy(), abs=1e-6
    )


def test_model_depends_on_seed_but_not_row_order_or_partitioning(spark):
    pdf = make_synthetic_rows(2000, seed=7)
    settings = replace(SETTINGS, trees=4, partitions=3)
    baseline = fit(spark, pdf, settings)
    shuffled_df = spark.createDataFrame(pdf.sample(frac=1, random_state=1)).repartition(
        5
    )
    assert trees_equal(baseline, fit_forest(shuffled_df, FEATURES, "y", settings))
    assert not trees_equal(baseline, fit(spark, pdf, replace(settings, seed=1)))
    assert (
        baseline.trees.value.shape == (4, 2**SETTINGS.depth)
        and (baseline.trees.cover.sum(axis=1) == len(pdf)).all()
    )


def test_cached_model_is_reused_only_for_same_data_and_settings(
    spark, forest, monkeypatch
):
    fit_calls = []
    monkeypatch.setattr(
        boosting, "fit_forest", lambda *args: fit_calls.append(args) or forest
    )
    df = spark.createDataFrame(make_synthetic_rows(50, seed=8))
    for train_df in (df, df.repartition(3)):
        assert (
            trees_equal(fit_forest_cached(train_df, FEATURES, "y", SETTINGS), forest)
            and len(fit_calls) == 1
        )
    fit_forest_cached(df, FEATURES, "y", replace(SETTINGS, seed=1))
    fit_forest_cached(df.replace(13, 14, "hour"), FEATURES, "y", SETTINGS)
    fit_forest_cached(df, FEATURES, "kind", SETTINGS)
    assert len(fit_calls) == 4


def test_single_row_fits_constant_and_empty_input_returns_none(spark):
    pdf = make_synthetic_rows(5, seed=1).assign(y=2.0)
    assert set(
        score(spark, fit(spark, pdf[:1], replace(SETTINGS, trees=8, rate=1)), pdf)[
            "prediction"
        ]
    ) == {2.0}
    assert (
        fit_forest_cached(spark.createDataFrame(pdf).limit(0), FEATURES, "y", SETTINGS)
        is None
    )


def test_duplicate_rows_count_toward_cover_but_traverse_trees_once(
    spark, forest, walked
):
    pdf = make_synthetic_rows(3000, seed=1)
    forest_with_cover = forest.covering(spark.createDataFrame(pd.concat([pdf] * 3)))
    assert walked.value == len(pdf.drop_duplicates(list(FEATURES)))
    leaves_by_tree = _leaves(
        forest.trees, pdf[list(FEATURES)].fillna(-np.inf).to_numpy(np.float32)
    )
    expected = [
        3 * np.bincount(leaves, minlength=2**SETTINGS.depth)
        for leaves in leaves_by_tree
    ]
    assert np.array_equal(forest_with_cover.trees.cover, expected)


def test_duplicate_rows_in_batch_are_all_scored_but_traverse_trees_once(
    spark, forest, walked
):
    pdf = pd.concat([make_synthetic_rows(40, seed=9)] * 25)
    scored = as_pandas(
        spark.createDataFrame(pdf)
        .coalesce(1)
        .withColumn("prediction", forest.prediction())
    )
    assert len(scored) == len(pdf) and walked.value == len(
        pdf.drop_duplicates(list(FEATURES))
    )
    leaves_by_tree = _leaves(
        forest.trees, scored[list(FEATURES)].fillna(-np.inf).to_numpy(np.float32)
    )
    expected = sum(
        leaf_values[leaves]
        for leaf_values, leaves in zip(forest.trees.value, leaves_by_tree)
    )
    assert np.array_equal(scored["prediction"], expected)


def test_shapley_task_combines_batches_without_buffering_entire_partition(
    spark, forest, monkeypatch
):
    lookup_count = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        "cordonlens.models.forest._look_up",
        lambda trees, tables, x: lookup_count.add(len(x)) or _look_up(trees, tables, x),
    )

    def compute_shap_values(count: int) -> np.ndarray:
        columns = (
            "id % 23 AS hour",
            "id % 23 / 40 AS size",
            "id % 23 % 3 AS kind",
            "1 AS constant",
        )
        df = spark.range(count, numPartitions=1).selectExpr("id", *columns)
        return np.stack(
            as_pandas(df.withColumn("shap", forest.shapley_values())).sort_values("id")[
                "shap"
            ]
        )

    shap_values = compute_shap_values(95_000)
    assert lookup_count.value == 2 * 23
    assert np.array_equal(shap_values, compute_shap_values(23)[np.arange(95_000) % 23])
