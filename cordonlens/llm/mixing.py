"""Mix sources to target weights using proportionate-fair (Pfair) scheduling (Baruah et al., 1996).

Each source is shuffled and split into blocks. For a source with share `w`, block `j` (zero-based) is released at slot
`floor(j / w)` and is due before slot `ceil((j + 1) / w)`. Each slot is assigned the released block with the earliest
deadline. After any `t` slots, every source's block count differs from `w * t` by less than one.

With integer weights, the schedule repeats with a period equal to their sum. A `MixtureConfig` has a short period, which
is scheduled on the driver. A quota table makes the whole mix a single period, which is scheduled on the cluster. Spark
ranks the rows within each source, then derives each row's slot from a join with the schedule and arithmetic.
"""

import heapq
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cordonlens.llm.frames import (
    join_lookup,
    join_skewed_lookup,
    hint_shuffle_hash,
    store,
    temporary_tables,
    unique_column_name,
)
from cordonlens.llm.ranking import shuffled_order, with_rank
from cordonlens.llm.timetable import Cohort, build_pfair_schedule
from cordonlens.runtime import create_literal_df

# Caps the size of a `MixtureConfig` schedule, and therefore the number of sources; both tables are broadcast.
MAX_PERIOD = 200_000


@dataclass(frozen=True)
class MixtureConfig:
    """Relative target weights by source. Unlisted sources, including null, are pooled into one with weight `rest`."""

    weights: Mapping[str, float]
    rest: float = 0

    def slots(self) -> list[int]:
        """Reduce the weights to the smallest integers with the same ratio: named sources in order, then `rest`."""
        ratios = [
            Fraction(weight).limit_denominator(MAX_PERIOD)
            for weight in (*self.weights.values(), self.rest)
        ]
        if min(ratios) < 0 or not any(ratios):
            raise ValueError("weights must not be negative, and one must be positive")
        scale = Fraction(
            math.lcm(*(w.denominator for w in ratios)),
            math.gcd(*(w.numerator for w in ratios)),
        )
        if sum(ratios) * scale > MAX_PERIOD:
            raise ValueError(
                f"round the weights: as whole numbers they must add up to at most {MAX_PERIOD}"
            )
        return [int(weight * scale) for weight in ratios]


def compute_temperature_quotas(
    docs_df: DataFrame, exponent: float = 0.5, source_col: str = "source"
) -> DataFrame:
    """Compute a row `quota` for each `source`, including null, that downsamples large sources.

    A source with `k` times the mean row count gets `k ** exponent` times the mean, rounded to the nearest row. Sources
    below the mean keep all their rows.
    """
    counts_df = store(
        docs_df.groupBy(F.col(source_col).cast("string").alias("source")).count()
    )
    mean_count = counts_df.agg(F.avg("count")).first()[0] or 1
    quota = F.least("count", mean_count * F.pow(F.col("count") / mean_count, exponent))
    return counts_df.select("source", F.round(quota).cast("long").alias("quota"))


def schedule_pfair_period(slot_counts: Sequence[int]) -> list[list[int]]:
    """Return each source's slots in one period, scheduled earliest-deadline-first. Ties go to the lowest index."""
    period = sum(slot_counts)
    schedule: list[list[int]] = [[] for _ in slot_counts]
    pending = [(0, source) for source, count in enumerate(slot_counts) if count]
    ready = []
    for slot in range(period):
        while pending and pending[0][0] <= slot:
            _, source = heapq.heappop(pending)
            deadline = -(-(len(schedule[source]) + 1) * period // slot_counts[source])
            heapq.heappush(ready, (deadline, source))
        _, source = heapq.heappop(ready)
        schedule[source].append(slot)
        heapq.heappush(
            pending, (len(schedule[source]) * period // slot_counts[source], source)
        )
    return schedule


def mix_sources(
    docs_df: DataFrame,
    mixture: MixtureConfig | DataFrame,
    block_rows: int = 1,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Interleave sources without replacement, stopping at the first slot whose source has no full block left.

    Instead of weights, `mixture` can be a DataFrame of any size with one row `quota` per `source`, where null is a
    separate source. Each source then contributes exactly the full blocks that fit its quota, or all of its full blocks
    if it has fewer.

    Adds the source's target `share`, the row's `block` within its source, that block's `release`, `deadline` and
    `slot`, the row's contiguous `position` in the mix, and `selected`. Rows past the end of the mix and rows from
    zero-weight sources are not selected and have a null slot and position.

    A weighted source with no full block is excluded, and its share is redistributed among the others. Rows with
    duplicate or null ids get distinct positions, in arbitrary relative order. Document text is not used.
    """
    if block_rows < 1:
        raise ValueError("a block must have at least one row")
    if not isinstance(mixture, MixtureConfig):
        return _mix_by_quotas(docs_df, mixture, block_rows, seed, id_col, source_col)
    spark = docs_df.sparkSession
    stream_col = unique_column_name(docs_df, "stream")
    rank_col = unique_column_name(docs_df, "place")
    slot_counts = mixture.slots()
    stream_ids_df = create_literal_df(
        spark, enumerate(mixture.weights), "stream int, source string"
    )
    tagged_df = join_lookup(
        docs_df,
        F.broadcast(stream_ids_df),
        {"source": F.col(source_col).cast("string")},
        lambda match: {
            stream_col: F.coalesce(match["stream"], F.lit(len(mixture.weights)))
        },
    )
    block_counts = {
        stream_id: num_rows // block_rows
        for stream_id, num_rows in tagged_df.groupBy(stream_col).count().collect()
    }
    slot_counts = [
        count if block_counts.get(stream_id) else 0
        for stream_id, count in enumerate(slot_counts)
    ]
    period = sum(slot_counts)
    schedule = schedule_pfair_period(slot_counts)
    exhaustion_slots = [
        block_counts[i] // count * period + schedule[i][block_counts[i] % count]
        for i, count in enumerate(slot_counts)
        if count
    ]
    schedule_rows = [
        (i, turn, slot, slot_counts[i])
        for i, slots in enumerate(schedule)
        for turn, slot in enumerate(slots)
    ]
    schedule_df = create_literal_df(
        spark, schedule_rows, "stream int, turn long, slot long, turns long"
    )

    rank = F.col(rank_col)["rank"]
    block = F.call_function("div", rank, F.lit(block_rows))
    block_in_period = F.try_mod(block, F.lit(slot_counts)[F.col(stream_col)])

    def build_output_columns(match: Column) -> dict[str, Column]:
        def divide_by_slot_count(value: Column) -> Column:
            return F.call_function("div", value, match["turns"])

        slot = divide_by_slot_count(block) * period + match["slot"]
        is_selected = F.coalesce(slot < min(exhaustion_slots, default=0), F.lit(False))
        return {
            "share": F.coalesce(match["turns"] / max(1, period), F.lit(0.0)),
            "block": block,
            "release": divide_by_slot_count(block * period),
            "deadline": divide_by_slot_count((block + 1) * period + match["turns"] - 1),
            "slot": F.when(is_selected, slot),
            "position": F.when(is_selected, slot * block_rows + rank % block_rows),
            "selected": is_selected,
        }

    ranked_df = with_rank(
        tagged_df, rank_col, F.col(stream_col), *shuffled_order(id_col, seed)
    )
    return join_lookup(
        ranked_df,
        F.broadcast(schedule_df),
        {"stream": F.col(stream_col), "turn": block_in_period},
        build_output_columns,
    ).drop(stream_col, rank_col)


def _mix_by_quotas(
    docs_df: DataFrame,
    quotas_df: DataFrame,
    block_rows: int,
    seed: int,
    id_col: str,
    source_col: str,
) -> DataFrame:
    stream_col, rank_col, key_col, slot_col = (
        unique_column_name(docs_df, name) for name in ("stream", "place", "key", "slot")
    )
    streams_df = _build_quota_streams(docs_df, quotas_df, block_rows, seed, source_col)
    cohort_sizes = sorted(streams_df.groupBy("turns").count().collect(), reverse=True)
    period = sum(num_blocks * num_sources for num_blocks, num_sources in cohort_sizes)
    schedule_df = build_pfair_schedule(
        docs_df.sparkSession,
        [
            Cohort(num_blocks, num_sources, period)
            for num_blocks, num_sources in cohort_sizes
        ],
    )
    schedule_df = schedule_df.withColumn(key_col, F.struct("turns", "turn", "member"))
    # Grouping tells the optimizer the join key is unique, so it can drop the join when slot and position are unused.
    schedule_df = schedule_df.groupBy(key_col).agg(F.min("slot").alias(slot_col))

    rank = F.col(rank_col)["rank"]
    num_blocks = F.col(stream_col)["turns"]
    block = F.call_function("div", rank, F.lit(block_rows))
    # Cast to decimal because this product overflows a long with billions of rows.
    scaled_block = block.cast("decimal(19, 0)") * period
    output_columns = {
        "share": F.coalesce(num_blocks / max(1, period), F.lit(0.0)),
        "block": block,
        "release": F.call_function("div", scaled_block, num_blocks),
        "deadline": F.call_function(
            "div", scaled_block + period + num_blocks - 1, num_blocks
        ),
        "slot": F.col(slot_col),
        "position": F.col(slot_col) * block_rows + rank % block_rows,
        "selected": F.coalesce(block < num_blocks, F.lit(False)),
    }
    source_key = _source_key(source_col)
    ranked_df = with_rank(docs_df, rank_col, source_key, *shuffled_order(id_col, seed))
    keyed_df = join_skewed_lookup(
        ranked_df, streams_df, {"source": source_key}, lambda match: {stream_col: match}
    ).withColumn(
        key_col,
        F.struct(
            num_blocks.alias("turns"),
            block.alias("turn"),
            F.col(stream_col)["member"].alias("member"),
        ),
    )
    return (
        keyed_df.join(hint_shuffle_hash(schedule_df), key_col, "left")
        .withColumns(output_columns)
        .drop(stream_col, rank_col, key_col, slot_col)
    )


def _build_quota_streams(
    docs_df: DataFrame,
    quotas_df: DataFrame,
    block_rows: int,
    seed: int,
    source_col: str,
) -> DataFrame:
    """Return each contributing `source`, its block count (`turns`) and its index among sources with that count (`member`)."""
    counts_df = docs_df.groupBy(_source_key(source_col).alias("source")).count()
    positive_quotas_df = quotas_df.where(F.col("quota") > 0).select(
        _source_key("source").alias("source"), F.col("quota").cast("long")
    )
    num_blocks = F.call_function(
        "div", F.least("count", "quota"), F.lit(block_rows)
    ).alias("turns")
    with temporary_tables(docs_df.sparkSession) as materialize_temp:
        active_sources_df = materialize_temp(
            counts_df.join(hint_shuffle_hash(positive_quotas_df), "source")
            .select("source", num_blocks)
            .where(F.col("turns") > 0)
        )
        ranked_df = with_rank(
            active_sources_df, "place", F.col("turns"), *shuffled_order("source", seed)
        )
        return store(
            ranked_df.select("source", "turns", F.col("place")["rank"].alias("member"))
        )


def _source_key(source_col: str) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(F.col(source_col).cast("string").alias("name"))
