"""Test the similarity range join against brute-force pairwise comparison."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cordonlens.llm import queries
from cordonlens.llm.embedding_dedup import (
    compute_cell_memberships,
    find_embedding_duplicates,
)
from cordonlens.runtime import create_literal_df
from tests.llm.made_up import (
    preserves_conflicting_columns,
    reference_connected_components,
    with_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def brute_force_dedup(
    x: np.ndarray, labels: np.ndarray, threshold: float
) -> list[tuple]:
    adjacency = (
        (l2_normalize(x) @ l2_normalize(x).T >= threshold)
        & (labels[:, None] == labels)
        & ~np.eye(len(x), dtype=bool)
    )
    components = reference_connected_components(
        range(len(x)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, adjacency[n].sum(), components[n], components[n] == n)
        for n in range(len(x))
    ]


def results(df) -> list[tuple]:
    return list(
        map(
            tuple,
            df.select("vec_id", "n_links", "component_id", "kept")
            .orderBy("vec_id")
            .collect(),
        )
    )


@pytest.mark.parametrize(
    "dimensions, threshold, max_pivots", [(3, 0.995, 1000), (32, 0.93, 3)]
)
def test_edges_and_components_match_brute_force_across_cells_and_tiles(
    spark, dimensions, threshold, max_pivots
):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(600, dimensions))
    labels = rng.integers(0, 2, 600)
    x[:200], labels[:200] = x[0] + 0.25 * rng.normal(size=(200, dimensions)), 0
    x[200:240], x[240:250] = x[5], 3 * x[300:310]
    embeddings_df = create_literal_df(
        spark, zip(range(600), x.tolist(), labels.tolist()), SCHEMA
    )
    result_df = find_embedding_duplicates(
        embeddings_df, threshold, cell_rows=24, max_pivots=max_pivots
    )
    assert results(result_df) == brute_force_dedup(x, labels, threshold)


def test_bounds_prune_most_cells_and_cover_each_similar_pair_once():
    x = l2_normalize(np.random.default_rng(1).normal(size=(2000, 3)))
    primary_cell, probe_mask = compute_cell_memberships(x, x[:50], 0.99)
    a, b = np.nonzero((x @ x.T >= 0.99) & (primary_cell[:, None] != primary_cell))
    assert (
        len(a) > 100
        and (probe_mask[a, primary_cell[b]] != probe_mask[b, primary_cell[a]]).all()
    )
    assert probe_mask.sum(axis=1).mean() < 3


def test_handles_edge_case_rows_and_preserves_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0, 0.0], 1),
        (None, [1.0, 0.0], 1),
    ]
    rows += [
        (30, [1e300, 0.0], 1),
        (31, [1e-300, -0.0], 1),
        (32, [1e-300, 0.0], 1),
        *[(33, [1.0, 0.1], 1)] * 2,
    ]
    result_df = find_embedding_duplicates(
        with_conflicting_columns(create_literal_df(spark, rows, SCHEMA)).withColumn(
            "kept", F.lit(7)
        )
    )
    singletons = [(n, 0, n, True) for n in (None, *range(12), 20, 21, 22)]
    assert results(result_df) == singletons + [
        (n, 4, 30, n == 30) for n in (30, 31, 32, 33, 33)
    ]
    assert preserves_conflicting_columns(result_df.collect())


def test_handles_empty_table_without_labels(spark):
    assert (
        find_embedding_duplicates(
            create_literal_df(spark, [], SCHEMA).drop("label"), label_col=None
        ).collect()
        == []
    )


def test_query_matches_brute_force_on_sample_with_injected_duplicates(
    spark, tiny_dir, tmp_path
):
    sample_df = pd.read_parquet(f"{tiny_dir}/embeddings.parquet")
    x = np.tile(np.stack(sample_df["embedding"]), (2, 1))
    labels = np.tile(sample_df["label"], 2)
    x[len(sample_df) :] += np.random.default_rng(2).normal(
        0, 0.05, (len(sample_df), x.shape[1])
    )
    augmented_df = pd.DataFrame(
        {"vec_id": range(len(x)), "embedding": list(x), "label": labels}
    )
    augmented_df.to_parquet(tmp_path / "embeddings.parquet")
    expected = brute_force_dedup(x.astype(float), labels, 0.93)
    assert 100 < sum(not is_kept for *_, is_kept in expected) < 400
    assert results(queries.embedding_components(spark, str(tmp_path))) == expected
