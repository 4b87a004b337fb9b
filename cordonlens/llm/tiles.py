"""Pairwise row comparison within arbitrarily large groups, using bounded-size tiles to avoid materializing pairs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from cordonlens.runtime import materialize


def deal_into_tiles(members: DataFrame, spread_by: Column, load: Column) -> DataFrame:
    """Replicate rows into tiles so that each `probe` row is paired with every other row in its `group` exactly once.

    `load` is the fraction of a block's capacity that a row uses. A group's probe and non-probe rows are hashed by
    `spread_by` into separate blocks. Each tile pairs a probe block (`left`) with itself or a later block (`right`).
    A group that fits in one block produces a single tile. `members` is read twice.
    """
    is_probe = F.col("probe")
    block = F.col("block")
    paired_block = F.col("partner")
    fits_one_block = F.sum(load) <= 1
    block_counts = members.groupBy("group").agg(
        F.ceil(F.sum(F.when(is_probe, load))).alias("probe_blocks"),
        F.when(fits_one_block, 0)
        .otherwise(F.ceil(F.sum(F.when(is_probe, 0).otherwise(load))))
        .alias("other_blocks"),
    )
    n_probe = F.col("probe_blocks")
    n_other = F.col("other_blocks")
    row_hash = F.xxhash64(spread_by)
    block_id = F.when(is_probe | (n_other == 0), F.pmod(row_hash, n_probe)).otherwise(
        n_probe + F.pmod(row_hash, n_other)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(is_probe, n_probe + n_other).otherwise(n_probe) - 1
    )
    return (
        members.join(materialize(block_counts.where(n_probe > 0)), "group")
        .withColumn("block", block_id)
        .withColumn("partner", F.explode(paired_blocks))
        .withColumns(
            {
                "left": F.least(block, paired_block),
                "right": F.greatest(block, paired_block),
            }
        )
        .select(*members.columns, "block", "left", "right")
    )


def group_by_tile(tiles: DataFrame) -> GroupedData:
    return tiles.groupBy("group", "left", "right")


def get_tile_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's left and right row indices, and a mask of the pairs to compare in this tile."""
    block = tile["block"].to_numpy()
    is_probe = tile["probe"].to_numpy()
    is_left = is_probe & (block == tile["left"][0].as_py())
    left = np.flatnonzero(is_left)
    right = np.flatnonzero(block == tile["right"][0].as_py())
    return left, right, ~is_left[right] | (left[:, None] < right)
