"""Earliest-deadline-first scheduling for a Pfair period of any length, computed in parallel over slot ranges.

Sources with the same number of turns share release times and deadlines, so they are scheduled as one cohort. A period
of `p` slots has fewer than `sqrt(2 * p)` cohorts, regardless of the number of sources.

The backlog after a slot (blocks released minus slots elapsed) is independent of the scheduling order. The first pass
computes the minimum backlog since each cohort's latest release, which determines the blocks pending at the start of
each range. The second pass schedules each range from that state, giving the same result as a single sequential pass.
"""

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Number of slots a task holds in memory at once. Does not affect the schedule.
STRETCH_SLOTS = 1 << 14


@dataclass(frozen=True)
class Cohort:
    """A group of `members` sources, each allocated `turns` of the `period` slots."""

    turns: int
    members: int
    period: int

    def release(self, turn: int) -> int:
        return turn * self.period // self.turns

    def deadline(self, turn: int) -> int:
        return -(-(turn + 1) * self.period // self.turns)

    def released_before(self, slot: int) -> int:
        return -(-slot * self.turns // self.period)


def build_pfair_schedule(spark: SparkSession, cohorts: Sequence[Cohort]) -> DataFrame:
    """Return one row per `slot` with the scheduled cohort's `turns`, the `turn` index and the `member` index."""
    period = cohorts[0].period if cohorts else 0
    range_size = max(STRETCH_SLOTS, len(cohorts))
    n_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")), period // range_size + 1
    )

    def find_min_backlogs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for start in (start for batch in batches for start in batch["id"].to_pylist()):
            min_backlogs = (
                compute_min_backlogs(cohorts, start - range_size, start)
                if start
                else [0] * len(cohorts)
            )
            rows = [
                (start, i, cohorts[i].released_before(start), backlog)
                for i, backlog in enumerate(min_backlogs)
            ]
            yield _to_int64_batch(rows, ["start", "cohort", "released", "low"])

    def schedule_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, min_backlogs in zip(
                batch["start"].to_pylist(), batch["lows"], strict=True
            ):
                rows = list(
                    schedule_slot_range(
                        cohorts,
                        start,
                        min(start + range_size, period),
                        min_backlogs.as_py(),
                    )
                )
                yield _to_int64_batch(rows, ["slot", "turns", "turn", "member"])

    release_window = Window.partitionBy("cohort", "released").orderBy("start")
    return (
        spark.range(0, period, range_size, n_partitions)
        .mapInArrow(
            find_min_backlogs, "start long, cohort long, released long, low long"
        )
        .withColumn("low", F.min("low").over(release_window))
        .repartition(n_partitions, "start")
        .groupBy("start")
        .agg(
            F.sort_array(F.collect_list(F.struct("cohort", "low")))["low"].alias("lows")
        )
        .mapInArrow(schedule_ranges, "slot long, turns long, turn long, member long")
    )


def compute_min_backlogs(cohorts: Sequence[Cohort], start: int, end: int) -> list[int]:
    """Return the minimum total backlog after any slot in `[start, end)` since each cohort's latest release."""
    arrivals = [0] * (end - start)
    for cohort in cohorts:
        for turn in range(cohort.released_before(start), cohort.released_before(end)):
            arrivals[cohort.release(turn) - start] += cohort.members
    initial_backlog = (
        sum(cohort.released_before(start) * cohort.members for cohort in cohorts)
        - start
    )
    backlogs = initial_backlog + np.cumsum(np.array(arrivals, np.int64) - 1)
    suffix_mins = np.minimum.accumulate(backlogs[::-1])[::-1]
    return [
        int(
            suffix_mins[max(0, cohort.release(cohort.released_before(end) - 1) - start)]
        )
        for cohort in cohorts
    ]


def schedule_slot_range(
    cohorts: Sequence[Cohort], start: int, end: int, min_backlogs: Sequence[int]
) -> Iterator[tuple[int, int, int, int]]:
    """Yield the schedule rows for slots in `[start, end)`, breaking deadline ties by lowest cohort index.

    `min_backlogs` holds the minimum backlog between each cohort's latest release and `start`.
    """
    scheduled = [cohort.released_before(start) * cohort.members for cohort in cohorts]
    ready_heap: list[tuple[int, int]] = []
    pending, backlog = [0] * len(cohorts), 0
    # If the backlog drops to k, only the k released blocks with the latest deadlines are still pending.
    for i in sorted(range(len(cohorts)), key=min_backlogs.__getitem__):
        heapq.heappush(
            ready_heap, (cohorts[i].deadline(cohorts[i].released_before(start) - 1), i)
        )
        pending[i] = cohorts[i].members
        backlog += pending[i]
        while backlog > min_backlogs[i]:
            earliest = ready_heap[0][1]
            n_completed = min(pending[earliest], backlog - min_backlogs[i])
            pending[earliest] -= n_completed
            backlog -= n_completed
            if not pending[earliest]:
                heapq.heappop(ready_heap)
    scheduled = [
        count - n_pending for count, n_pending in zip(scheduled, pending, strict=True)
    ]
    release_heap = [
        (c.release(scheduled[i] // c.members), i)
        for i, c in enumerate(cohorts)
        if not pending[i]
    ]
    heapq.heapify(release_heap)

    for slot in range(start, end):
        while release_heap and release_heap[0][0] <= slot:
            _, i = heapq.heappop(release_heap)
            heapq.heappush(
                ready_heap, (cohorts[i].deadline(scheduled[i] // cohorts[i].members), i)
            )
        i = ready_heap[0][1]
        turn, member = divmod(scheduled[i], cohorts[i].members)
        yield slot, cohorts[i].turns, turn, member
        scheduled[i] += 1
        if member + 1 == cohorts[i].members:
            heapq.heappop(ready_heap)
            heapq.heappush(release_heap, (cohorts[i].release(turn + 1), i))


def _to_int64_batch(
    rows: list[tuple[int, ...]], column_names: list[str]
) -> pa.RecordBatch:
    return pa.record_batch(list(np.array(rows, np.int64).T.copy()), column_names)
