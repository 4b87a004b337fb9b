"""Find near-duplicate embeddings with an exact metric range join, partitioned into Voronoi cells around pivots.

On the unit sphere, a cosine similarity of at least `t` equals a distance of at most `r = sqrt(2 - 2t)`. Each vector is
assigned to the cell of its nearest pivot, its home cell. By the triangle inequality, it can only have a neighbour in
another cell if that cell's pivot is at most `2r` farther away than its own, and it lies within `r` of the hyperplane
bisecting the two pivots. The vector is replicated to those cells, and each cell is then self-joined independently.

Replication between two cells is one-way, so each pair is compared once and link counts can be summed. Identical vectors
are deduplicated before the join. Oversized cells are split into tiles, which emit counts and a spanning forest instead
of all matching pairs.

Pruning effectiveness depends on the data. Uniformly distributed high-dimensional vectors are close to every cell
boundary, in which case the cost is quadratic in the number of vectors per label, as it is for any exact method.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cordonlens.llm.batches import chunk_by_size
from cordonlens.llm.components import connected_components, find_local_roots
from cordonlens.llm.frames import (
    join_lookup,
    hint_shuffle_hash,
    store,
    temporary_tables,
)
from cordonlens.llm.tiles import group_by_tile, deal_into_tiles, get_tile_pairs

# Widens the pruning bounds to absorb floating-point error. This can only add replicas.
_TOLERANCE = 1e-6
_DISTANCES_PER_BATCH = 1 << 20


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.93,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
    cell_rows: int = 1024,
    max_pivots: int = 8192,
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least `threshold`, per label if `label_col` is set.

    Adds `n_links` (number of other rows directly linked), `component_id` (smallest id in the connected component) and
    `kept` (true for that id). A row has no links if its id or label is null, or its vector is null, empty, zero or has
    a null or non-finite element. Vectors of different dimensions are never linked. Duplicate rows link to each other,
    and rows with the same id belong to the same component.

    Each label gets one pivot per `cell_rows` distinct vectors, or fewer to keep the total across labels within twice
    `max_pivots`. Both parameters only affect speed and memory use.
    """
    if not -1 <= threshold <= 1 or min(cell_rows, max_pivots) < 1:
        raise ValueError(
            "threshold must be from -1 to 1, and cell_rows and max_pivots at least 1"
        )
    vec_id = F.col(id_col).cast("long")
    vector = F.col(vector_col)
    label = F.col(label_col) if label_col else F.lit(0)
    is_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    is_valid = (
        vec_id.isNotNull()
        & label.isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    space_key = _digest(label, F.size(vector))
    point_key = _digest(label, vector)

    with temporary_tables(vectors.sparkSession) as materialize:
        valid_rows = vectors.where(is_valid).select(
            space_key.alias("space"),
            point_key.alias("point"),
            vector.alias("vector"),
            vec_id.alias("node"),
        )
        by_point = valid_rows.groupBy("space", "point", "vector")
        points = materialize(
            by_point.agg(F.min("node").alias("node"), F.count("*").alias("n"))
        )
        cells = materialize(
            _assign_cells(
                points, _sample_pivots(points, cell_rows, max_pivots), threshold
            )
        )
        tile_results = materialize(_self_join_cells(cells, threshold, cell_rows))
        results = store(_aggregate_by_point(valid_rows, points, tile_results))

    def build_outputs(match: Column) -> dict[str, Column]:
        component = F.coalesce(match["component"], vec_id)
        n_links = F.coalesce(match["n_links"], F.lit(0))
        return {
            "n_links": n_links,
            "component_id": component,
            "kept": component.eqNullSafe(vec_id),
        }

    # Give invalid rows well-distributed join keys that match nothing, since null keys would skew to one partition.
    join_key = F.when(is_valid, point_key).otherwise(
        vec_id.cast("string").cast("binary")
    )
    return join_lookup(
        vectors, hint_shuffle_hash(results), {"point": join_key}, build_outputs
    )


def _digest(*values: Column) -> Column:
    fields = F.struct(
        *(value.alias(f"field{index}") for index, value in enumerate(values))
    )
    return F.unhex(F.sha2(F.to_json(fields), 256))


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Return same-dimension vectors as L2-normalized matrix rows, rescaling first to avoid overflow when squaring."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _sample_pivots(
    points: DataFrame, cell_rows: int, max_pivots: int
) -> dict[bytes, np.ndarray]:
    """Sample pivots for each space (label and dimension) that needs multiple cells. Fewer than `max_pivots` do."""
    rows_per_pivot = max(cell_rows, -(-points.count() // max_pivots))
    large_spaces = (
        points.groupBy("space").count().where(F.col("count") > rows_per_pivot)
    )
    bucket = F.pmod(F.xxhash64("point"), F.ceil(F.col("count") / rows_per_pivot)).alias(
        "lot"
    )
    by_bucket = points.join(F.broadcast(large_spaces), "space").groupBy("space", bucket)
    pivots = (
        by_bucket.agg(F.min_by("vector", "point").alias("vector"))
        .toArrow()
        .sort_by("lot")
    )
    vectors = pivots["vector"].combine_chunks()
    return {
        space: _normalize_vectors(vectors.take(indices))
        for space, indices in _rows_by_space(pivots["space"])
    }


def _rows_by_space(
    spaces: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[bytes, np.ndarray]]:
    indexed = pa.table({"space": spaces, "row": np.arange(len(spaces))})
    grouped = indexed.group_by("space", use_threads=False).aggregate([("row", "list")])
    for space, indices in zip(
        grouped["space"].to_pylist(), grouped["row_list"], strict=True
    ):
        yield space, indices.values.to_numpy()


def compute_cell_memberships(
    unit_vectors: np.ndarray, pivots: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit vector's home cell, and a mask of all cells it is assigned or replicated to."""

    def to_distance(cosines: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0, 2 - 2 * cosines))

    radius = to_distance(threshold) + _TOLERANCE
    cosines = unit_vectors @ pivots.T
    home_cells = cosines.argmax(axis=1)
    max_cosines = cosines.max(axis=1, keepdims=True)
    near_pivot = to_distance(cosines) <= to_distance(max_cosines) + 2 * radius
    near_plane = (
        max_cosines - cosines
        <= radius * to_distance(pivots[home_cells] @ pivots.T) + _TOLERANCE
    )
    # Alternate the replication direction between lower and higher cell indices to balance replicas across cells.
    index_diff = np.arange(len(pivots)) - home_cells[:, None]
    is_replica_target = (index_diff > 0) == (index_diff % 2 == 0)
    return home_cells, (near_pivot & near_plane & is_replica_target) | (index_diff == 0)


def _assign_cells(
    points: DataFrame, pivots: dict[bytes, np.ndarray], threshold: float
) -> DataFrame:
    """Return one row per point and assigned cell, with `probe` set to true in the point's home cell."""
    broadcast_pivots = points.sparkSession.sparkContext.broadcast(pivots)

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def add_cell_columns(
            rows: pa.RecordBatch, cells: np.ndarray, is_home_cell: np.ndarray
        ) -> pa.RecordBatch:
            return rows.append_column("cell", pa.array(cells)).append_column(
                "probe", pa.array(is_home_cell)
            )

        for batch in batches:
            is_single_cell = np.ones(len(batch), bool)
            for space, indices in _rows_by_space(batch["space"]):
                if (space_pivots := broadcast_pivots.value.get(space)) is None:
                    continue
                is_single_cell[indices] = False
                for chunk in chunk_by_size(
                    np.full(len(indices), space_pivots.size), _DISTANCES_PER_BATCH
                ):
                    sub_batch = batch.take(indices[chunk])
                    home_cells, memberships = compute_cell_memberships(
                        _normalize_vectors(sub_batch["vector"]), space_pivots, threshold
                    )
                    point_indices, cells = np.nonzero(memberships)
                    yield add_cell_columns(
                        sub_batch.take(point_indices),
                        cells,
                        cells == home_cells[point_indices],
                    )
            remaining = batch.filter(is_single_cell)
            yield add_cell_columns(
                remaining,
                np.zeros(len(remaining), np.int64),
                np.ones(len(remaining), bool),
            )

    schema = points.withColumns(
        {"cell": F.lit(0).cast("long"), "probe": F.lit(True)}
    ).schema.toNullable()
    return (
        points.mapInArrow(assign_batches, schema)
        .withColumn("group", F.struct("space", "cell"))
        .drop("space", "cell")
    )


def _self_join_cells(cells: DataFrame, threshold: float, cell_rows: int) -> DataFrame:
    """Self-join each cell by tile, returning each linked point's link count and smallest connected node per tile."""

    def join_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        left, right, pair_mask = get_tile_pairs(tile)
        unit_vectors = _normalize_vectors(tile["vector"].combine_chunks())
        row_counts = tile["n"].to_numpy()
        adjacency = pair_mask & (
            unit_vectors[left] @ unit_vectors[right].T >= threshold
        )
        n_links = np.zeros(len(tile), np.int64)
        n_links[left] += adjacency @ row_counts[right]
        n_links[right] += row_counts[left] @ adjacency
        src, dst = np.nonzero(adjacency)
        roots = tile["node"].take(find_local_roots(len(tile), left[src], right[dst]))
        result = pa.table(
            {
                "point": tile["point"],
                "node": tile["node"],
                "root": roots,
                "n_links": n_links,
            }
        )
        return result.filter(n_links > 0)

    tiles = deal_into_tiles(cells, F.col("point"), F.lit(1 / cell_rows))
    return group_by_tile(tiles).applyInArrow(
        join_tile, "point binary, node long, root long, n_links long"
    )


def _aggregate_by_point(
    valid_rows: DataFrame, points: DataFrame, tile_results: DataFrame
) -> DataFrame:
    duplicates = valid_rows.select("point", F.col("node").alias("a")).join(
        points.where(F.col("n") > 1), "point"
    )
    edges = (
        tile_results.select("node", "root")
        .union(duplicates.select("a", "node"))
        .toDF("a", "b")
    )
    duplicate_counts = points.select("point", "node", (F.col("n") - 1).alias("n_links"))
    link_counts = duplicate_counts.unionByName(tile_results.drop("root"))
    totals = link_counts.groupBy("point", "node").agg(F.sum("n_links").alias("n_links"))
    joined = totals.join(hint_shuffle_hash(connected_components(edges)), "node", "left")
    return joined.select(
        "point", "n_links", F.coalesce("component", "node").alias("component")
    )
