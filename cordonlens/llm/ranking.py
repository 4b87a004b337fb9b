"""Compute exact ranks within groups of any size, without sorting a whole group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cordonlens.llm.frames import hint_shuffle_hash, unique_column_name
from cordonlens.runtime import materialize


def shuffled_order(id_col: str, seed: int) -> tuple[Column, list[Column]]:
    """Return the `sort_key` and `tiebreakers` arguments of `with_rank` for a seeded random ordering by id."""
    id_hash = F.xxhash64(F.lit(seed), F.col(id_col))
    return F.shiftrightunsigned(id_hash, 11) / float(1 << 53), [F.col(id_col)]


def with_rank(
    df: DataFrame,
    output_col: str,
    group_key: Column,
    sort_key: Column,
    tiebreakers: Sequence[Column],
) -> DataFrame:
    """Add a struct column `output_col` with each row's zero-based `rank` within its group and the group's `size`.

    Rows are ordered by `sort_key`, which should be uniformly distributed between 0 and 1, then by `tiebreakers`. Each
    group is split into range buckets on `sort_key`. Bucket sizes are computed first so that each bucket can be ranked
    in a separate task. Null keys form their own group. Fully tied rows get consecutive ranks in arbitrary order.
    """
    num_buckets = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_col, offset_col, size_col = (
        unique_column_name(df, name) for name in ("slice", "before", "size")
    )
    bucketed_df = df.withColumn(
        bucket_col,
        F.struct(
            group_key.alias("group"), F.floor(sort_key * num_buckets).alias("number")
        ),
    )
    group_window = Window.partitionBy(F.col(bucket_col)["group"])
    running_count = F.sum("count").over(
        group_window.orderBy(F.col(bucket_col)["number"])
    )
    counts_df = bucketed_df.groupBy(bucket_col).count()
    counts_df = counts_df.select(
        bucket_col,
        (running_count - F.col("count")).alias(offset_col),
        F.sum("count").over(group_window).alias(size_col),
    )
    row_number = F.row_number().over(
        Window.partitionBy(bucket_col).orderBy(sort_key, *tiebreakers)
    )
    rank_struct = F.struct(
        (F.col(offset_col) + row_number - 1).alias("rank"),
        F.col(size_col).alias("size"),
    )
    return (
        bucketed_df.join(hint_shuffle_hash(materialize(counts_df)), bucket_col)
        .withColumn(output_col, rank_struct)
        .drop(bucket_col, offset_col, size_col)
    )
