"""Test that a Pfair schedule built from separate slot ranges matches the sequential schedule."""

from hypothesis import given, settings
from hypothesis import strategies as st

from cordonlens.llm.mixing import schedule_pfair_period
from cordonlens.llm.timetable import (
    Cohort,
    compute_min_backlogs,
    build_pfair_schedule,
    schedule_slot_range,
)


def as_cohorts(cohort_sizes: dict[int, int]) -> list[Cohort]:
    period = sum(
        num_blocks * num_members for num_blocks, num_members in cohort_sizes.items()
    )
    return [
        Cohort(num_blocks, num_members, period)
        for num_blocks, num_members in cohort_sizes.items()
    ]


def build_sorted_schedule(cohort_sizes: dict[int, int]) -> list[tuple]:
    sources = [
        (num_blocks, member)
        for num_blocks, num_members in cohort_sizes.items()
        for member in range(num_members)
    ]
    assignments = zip(
        sources, schedule_pfair_period([num_blocks for num_blocks, _ in sources])
    )
    return sorted(
        (slot, num_blocks, block, member)
        for (num_blocks, member), slots in assignments
        for block, slot in enumerate(slots)
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 5), min_size=1, max_size=10),
    st.data(),
)
def test_schedule_can_resume_from_any_slot(cohort_sizes, data):
    cohorts = as_cohorts(cohort_sizes)
    expected = build_sorted_schedule(cohort_sizes)
    start = data.draw(st.integers(1, len(expected)))
    assert (
        list(
            schedule_slot_range(
                cohorts, start, len(expected), compute_min_backlogs(cohorts, 0, start)
            )
        )
        == expected[start:]
    )


def test_backlog_carries_across_many_slot_ranges(spark, monkeypatch):
    monkeypatch.setattr("cordonlens.llm.timetable.STRETCH_SLOTS", 7)
    cohort_sizes = {401: 1, 97: 2, 30: 3, 7: 1, 2: 5, 1: 9}
    assert sorted(
        map(tuple, build_pfair_schedule(spark, as_cohorts(cohort_sizes)).collect())
    ) == build_sorted_schedule(cohort_sizes)
