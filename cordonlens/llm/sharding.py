"""Shard a corpus by proportional stratified interleaving, so each shard preserves the source distribution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cordonlens.llm.frames import unique_column_name
from cordonlens.llm.ranking import shuffled_order, with_rank


def assign_shards(
    docs_df: DataFrame,
    shards: int = 24,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Add `shard`, the zero-based shard index, and `slot`, the row's contiguous position within that shard.

    Each source is shuffled using `seed`, and its i-th row out of n gets a fractional rank between `i / n` and
    `(i + 1) / n`. All rows are sorted by fractional rank and split into equal ranges. This spreads every source evenly
    over the global order, so each shard, and each contiguous range within it, matches the corpus's source distribution.
    Shard sizes differ by at most one row.

    Null is treated as a separate source. Rows with duplicate or null ids get distinct slots, in arbitrary relative
    order; otherwise the result is independent of partitioning. With fewer rows than shards, some shards are empty.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    source_rank_col = unique_column_name(docs_df, "within")
    global_rank_col = unique_column_name(docs_df, "overall")
    source = F.col(source_col)
    ranked_df = with_rank(
        docs_df, source_rank_col, source, *shuffled_order(id_col, seed)
    )
    # Give each source its own seeded offset. A shared offset would put all very small sources in the same shards.
    source_offset, _ = shuffled_order(source_col, seed)
    fractional_rank = (F.col(source_rank_col)["rank"] + source_offset) / F.col(
        source_rank_col
    )["size"]
    ranked_df = with_rank(
        ranked_df,
        global_rank_col,
        F.lit(0),
        fractional_rank,
        [source, F.col(source_rank_col)["rank"]],
    )
    position = F.col(global_rank_col)["rank"]
    total_rows = F.col(global_rank_col)["size"]
    shard = _integer_divide(position * shards, total_rows)
    shard_start = _integer_divide(shard * total_rows + (shards - 1), F.lit(shards))
    return ranked_df.withColumns(
        {"shard": shard.cast("int"), "slot": position - shard_start}
    ).drop(source_rank_col, global_rank_col)


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet partitioned by `shard`. Reading a partition's files in name order yields its rows in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
