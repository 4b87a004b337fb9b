"""Tests for exactly-once ingestion into the summary store across reruns, failures and interruptions."""

import logging
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cordonlens.functions.dates import month_range
from cordonlens.jobs import quarantine, summary_audit
from cordonlens.jobs.ingest import IncompleteSummaryError, Ingest, require_complete
from cordonlens.runtime import run_concurrently, create_literal_df
from cordonlens.sources.paths import MissingInputError
from cordonlens.sources.raw_trips import TRIP_TABLES, MonthlyFiles, TripTables
from cordonlens.sources.schemas import RIDESHARE
from cordonlens.sources.summary_store import SummaryStore
from cordonlens.sources.totals_table import TotalsTable
from tests.compare import values
from tests.made_up import (
    make_taxi_row,
    make_raw_df,
    make_rideshare_row,
    write_rows,
    write_tables,
    zone_sets,
)

JANUARY, FEBRUARY, MARCH = (datetime(2025, month, 15, 12) for month in (1, 2, 3))


class IngestHarness:
    """Manages monthly rideshare files and a summary store. Each `ingest` call reopens the store to simulate a new run."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.raw = base_dir / "raw"
        self.summary = base_dir / "summary"

    def file(self, month: datetime) -> Path:
        return self.raw / f"fhvhv_tripdata_{month:%Y-%m}.parquet"

    def publish(self, month: datetime, *rows: dict) -> None:
        write_rows(self.spark, RIDESHARE, list(rows), self.file(month))

    def ingest(self, **options) -> Ingest:
        store = SummaryStore(self.spark, str(self.summary))
        return Ingest(
            MonthlyFiles(self.spark, str(self.raw)),
            zone_sets(self.spark),
            store,
            pause_seconds=0,
            **options,
        )

    def trips(self) -> list[tuple[int, int]]:
        return sorted(
            (row.month.month, row.trips) for row in self.ingest().store.read().collect()
        )

    def stored_files(self) -> dict:
        return {
            path: path.stat().st_mtime_ns
            for path in self.summary.rglob("*")
            if path.is_file()
        }


@pytest.fixture
def work(spark, tmp_path):
    return IngestHarness(spark, tmp_path)


def rideshare_statuses(statuses: dict) -> list[str]:
    return [
        status
        for dataset_month, status in sorted(statuses.items())
        if dataset_month.dataset == RIDESHARE
    ]


def inject_commit_failure(
    ingest: Ingest, monkeypatch, commits_allowed: int = 0
) -> Ingest:
    ingest.store.open_for_writing()
    original_commit = ingest.store.table._commit
    remaining_commits = iter(range(commits_allowed))

    def commit_or_interrupt(manifest):
        if next(remaining_commits, None) is None:
            raise KeyboardInterrupt
        original_commit(manifest)

    monkeypatch.setattr(ingest.store.table, "_commit", commit_or_interrupt)
    return ingest


def test_refresh_builds_only_new_months(work):
    quarter = month_range("2025-01", "2025-03")
    work.publish(JANUARY, make_rideshare_row(JANUARY), make_rideshare_row(JANUARY))
    work.publish(FEBRUARY, make_rideshare_row(FEBRUARY, trip_miles=0.0))
    assert rideshare_statuses(work.ingest().refresh(quarter)) == [
        "built",
        "built",
        "not published",
    ]

    initial_files = work.stored_files()
    work.publish(MARCH, make_rideshare_row(MARCH))
    assert rideshare_statuses(work.ingest().refresh(quarter)) == [
        "already done",
        "already done",
        "built",
    ]
    assert initial_files.items() <= work.stored_files().items()

    all_files = work.stored_files()
    statuses = work.ingest().refresh(quarter)
    assert work.stored_files() == all_files
    assert values(
        work.ingest().report(statuses).orderBy("dataset", "month"), "trips"
    ) == [2, 0, 1, None, None, None]


def test_builds_and_audits_single_month(spark, work):
    for month in (JANUARY, FEBRUARY, MARCH):
        work.publish(month, make_rideshare_row(month))
    work.ingest().refresh(month_range("2025-02"))
    assert work.trips() == [(2, 1)]
    assert summary_audit.run_month_audit(spark, str(work.summary))[
        "month_audit"
    ].isEmpty()

    work.ingest().refresh()
    audit_df = summary_audit.run_month_audit(spark, str(work.summary))["month_audit"]
    assert [tuple(row) for row in audit_df.collect()] == [
        ("Uber", "entering", 1, 1.5, 27.75, 12.0)
    ]
    assert ["month=2025-01-01" in path for path in audit_df.inputFiles()] == [True]
    assert tuple(
        summary_audit.run(spark, str(work.summary))["summary_units"].first()
    ) == (3, 86)


def test_read_raises_before_first_build_and_is_empty_after_refreshing_unpublished_month(
    work,
):
    work.publish(MARCH, make_rideshare_row(MARCH))
    with pytest.raises(MissingInputError, match="build it first"):
        work.trips()
    work.ingest().refresh(month_range("2025-01"))
    assert work.trips() == []


def test_interrupted_run_discards_uncommitted_month_and_restart_skips_committed_month(
    work, monkeypatch
):
    for month in (JANUARY, FEBRUARY):
        work.publish(month, make_rideshare_row(month))
    with pytest.raises(KeyboardInterrupt):
        inject_commit_failure(
            work.ingest(bytes_per_write=1), monkeypatch, commits_allowed=1
        ).refresh()
    assert [path.name for path in work.summary.glob("*/*/month=*")] == [
        "month=2025-01-01"
    ]

    files_before = work.stored_files()
    assert rideshare_statuses(work.ingest().refresh()) == ["already done", "built"]
    assert (
        files_before.items() <= work.stored_files().items()
        and work.ingest().store.table.unused_folders() == []
    )


def test_orphan_files_from_killed_run_are_listed_but_never_read(work, monkeypatch):
    for month in (JANUARY, FEBRUARY, MARCH):
        work.publish(month, make_rideshare_row(month))
    failing_ingest = inject_commit_failure(
        work.ingest(bytes_per_write=1), monkeypatch, commits_allowed=1
    )
    monkeypatch.setattr(failing_ingest.store.table, "discard_unfinished", lambda: None)
    with pytest.raises(KeyboardInterrupt):
        failing_ingest.refresh()
    (orphan_file,) = work.summary.glob("*/*/month=2025-02-01/*.parquet")
    # Truncate the file to simulate a crash mid-write.
    orphan_file.write_bytes(orphan_file.read_bytes()[:100])
    assert work.trips() == [(1, 1)]

    files_before = work.stored_files()
    assert rideshare_statuses(work.ingest().refresh()) == [
        "already done",
        "built",
        "built",
    ]
    assert work.trips() == [(1, 1), (2, 1), (3, 1)]
    assert files_before.items() <= work.stored_files().items()
    assert work.ingest().store.table.unused_folders() == [str(orphan_file.parents[2])]


def test_corrupt_file_fails_after_three_attempts_without_blocking_other_months(
    work, caplog
):
    for month in (JANUARY, MARCH):
        work.publish(month, make_rideshare_row(month))
    work.file(FEBRUARY).write_text("made up to be unreadable")
    with caplog.at_level(logging.WARNING, "cordonlens"):
        statuses = work.ingest().refresh()
    assert rideshare_statuses(statuses) == ["built", "failed", "built"]
    assert (
        sum("building fhvhv 2025-02 failed" in message for message in caplog.messages)
        == 3
    )
    with pytest.raises(IncompleteSummaryError, match="fhvhv 2025-02"):
        require_complete(statuses)

    work.publish(FEBRUARY, make_rideshare_row(FEBRUARY))
    assert rideshare_statuses(work.ingest().refresh()) == [
        "already done",
        "built",
        "already done",
    ]


def test_transient_write_failures_are_cleaned_up_and_retried(work, monkeypatch):
    work.publish(JANUARY, make_rideshare_row(JANUARY))
    ingest = work.ingest()
    original_add_units = ingest.store.add_units
    faults = [F.raise_error("disk full").cast("long")] * 2

    def flaky_add_units(df, units):
        original_add_units(
            df.withColumn("trips", faults.pop()) if faults else df, units
        )

    monkeypatch.setattr(ingest.store, "add_units", flaky_add_units)
    assert rideshare_statuses(ingest.refresh()) == ["built"]
    assert work.trips() == [(1, 1)] and ingest.store.table.unused_folders() == []


def test_cancelled_build_is_not_retried(spark, work):
    def run_cancelled_refresh():
        spark.sparkContext.setJobGroup("doomed", "cancelled before it starts")
        spark.sparkContext._jsc.sc().cancelJobGroupAndFutureJobs("doomed")
        work.ingest().refresh()

    work.publish(JANUARY, make_rideshare_row(JANUARY))
    with pytest.raises(Exception, match="SPARK_JOB_CANCELLED"):
        run_concurrently(spark, [run_cancelled_refresh])


def test_late_arriving_trip_merge_is_atomic_and_idempotent(work, monkeypatch):
    work.publish(JANUARY, make_rideshare_row(JANUARY, driver_pay=None, tips=None))
    work.publish(
        MARCH,
        make_rideshare_row(MARCH),
        make_rideshare_row(JANUARY, tips=None),
        make_rideshare_row(JANUARY, pulocationid=8),
    )
    work.ingest().refresh()
    with pytest.raises(KeyboardInterrupt):
        inject_commit_failure(work.ingest(), monkeypatch).merge_late_trips()
    assert work.trips() == [(1, 1), (3, 1)]

    assert len(work.ingest(bytes_per_write=1).merge_late_trips()) == 2
    assert len(list(work.summary.glob("write=*"))) == 2
    assert work.ingest().merge_late_trips() == set()
    assert work.trips() == [(1, 1), (1, 2), (3, 1)]
    merged_df = work.ingest().store.rows_with_late_trips().orderBy("pu_zone")
    rows = merged_df.select(
        "late_trips", "sum_driver_pay", "sum_tips", "merge_action"
    ).collect()
    assert [tuple(row) for row in rows] == [
        (1, 15.0, None, "updated"),
        (1, 15.0, 4.0, "inserted"),
    ]


def test_month_is_still_built_after_its_late_trips_are_merged(work):
    work.publish(MARCH, make_rideshare_row(FEBRUARY))
    work.ingest().refresh()
    work.ingest().merge_late_trips()
    work.publish(FEBRUARY, make_rideshare_row(FEBRUARY))
    assert rideshare_statuses(work.ingest().refresh()) == ["built", "already done"]
    assert work.trips() == [(2, 2)]


def test_incremental_load_of_trip_tables_matches_full_load(spark, tmp_path):
    months = (JANUARY, FEBRUARY, MARCH)
    data_dir = write_tables(
        spark,
        tmp_path / "data",
        [make_rideshare_row(month) for month in months],
        [make_taxi_row(JANUARY), make_taxi_row(MARCH)],
    )
    full_load, incremental_load = (
        Ingest.at(spark, data_dir, data_dir, str(tmp_path / name))
        for name in ("whole", "stepwise")
    )
    full_load.refresh()
    incremental_load.refresh(month_range("2025-02"))
    replace(
        incremental_load,
        bytes_per_write=incremental_load.raw.size_in_bytes() * 3 // 4 + 1,
    ).refresh()
    assert [
        len(list((tmp_path / name).glob("write=*"))) for name in ("whole", "stepwise")
    ] == [1, 3]
    assert sorted(incremental_load.store.read().collect()) == sorted(
        full_load.store.read().collect()
    )
    assert full_load.store.read().count() == 5


def test_lists_months_from_partitions_without_scanning_table(
    spark, tmp_path, monkeypatch
):
    raw_df = make_raw_df(
        spark,
        RIDESHARE,
        [
            make_rideshare_row(JANUARY),
            make_rideshare_row(MARCH, file_month=date(2025, 3, 17)),
        ],
    )
    raw_df.write.parquet(
        str(tmp_path / TRIP_TABLES[RIDESHARE]), partitionBy="file_month"
    )
    monkeypatch.setattr(TripTables, "read", None)
    tables = TripTables(spark, str(tmp_path))
    march = date(2025, 3, 1)
    assert sorted(
        dataset_month.month for dataset_month in tables.published({RIDESHARE: None})
    ) == [date(2025, 1, 1), march]
    assert tables.published({RIDESHARE: [date(2025, 2, 1), march]}) == {
        (RIDESHARE, march)
    }


def test_quarantine_preserves_raw_row_and_never_overwrites(spark, tmp_path):
    data_dir = write_tables(
        spark,
        tmp_path / "data",
        [make_rideshare_row(), make_rideshare_row(trip_time=0, bcf=0.77)],
        [make_taxi_row(fare_amount=-5.0)],
    )
    tables = quarantine.run(spark, data_dir, str(tmp_path / "quarantine"))
    quarantined_df = (
        tables["quarantined_trips"]
        .orderBy("dataset")
        .select("reason", "raw.bcf", "raw.total_amount")
    )
    assert [tuple(row) for row in quarantined_df.collect()] == [
        ("duration", 0.77, None),
        ("fare", None, 18.0),
    ]
    assert sorted(tuple(row)[2:] for row in tables["quarantine_balance"].collect()) == [
        (1, 0, 1),
        (2, 1, 1),
    ]
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        quarantine.run(spark, data_dir, str(tmp_path / "quarantine"))


@pytest.fixture
def table(spark, tmp_path):
    return TotalsTable(
        spark,
        str(tmp_path),
        {"day": "date", "name": "string"},
        {"n": "bigint"},
        ["day"],
    )


def counts(spark, *days: int):
    return create_literal_df(
        spark,
        [(date(2025, 1, day), "a", 1) for day in days],
        "day date, name string, n bigint",
    )


def test_add_rewrites_only_affected_partitions_and_preserves_reader_snapshots(
    spark, table
):
    table.add(counts(spark, 1, 2), {"feed": 0})
    snapshot_df = table.read()
    table.add(counts(spark, 2, 2, 3), {"feed": 1})
    assert values(table.read().orderBy("day"), "n") == [1, 3, 1]
    assert values(snapshot_df, "n") == [1, 1]
    assert [
        "day=2025-01-01" in path
        for path in set(snapshot_df.inputFiles()) & set(table.read().inputFiles())
    ] == [True]


def test_add_ignores_replayed_batch_and_rejects_partial_replay(spark, table):
    table.add(counts(spark, 1), {"a": 0})
    table.add(counts(spark, 1), {"a": 0})
    with pytest.raises(ValueError, match="already"):
        table.add(counts(spark, 1), {"a": 0, "b": 0})
    assert values(table.read(), "n") == [1]


def test_rows_outside_declared_partitions_cannot_overwrite_existing_data(spark, table):
    table.add(counts(spark, 1, 1), {"feed": 0})
    with pytest.raises(ValueError, match="day=2025-01-01"):
        table.add(counts(spark, 1, 2), {"feed": 1}, partitions=[(date(2025, 1, 2),)])
    assert values(table.read(), "n") == [2]


def test_discard_superseded_deletes_only_writes_from_current_run(spark, table):
    TotalsTable(spark, str(table.folder), table.keys, table.measures, ["day"]).add(
        counts(spark, 1), {"feed": 0}
    )
    table.add(counts(spark, 1, 2), {"feed": 1})
    previous_run_dirs = table.unused_folders()
    for batch_id in (2, 3):
        table.add(counts(spark, 1), {"feed": batch_id})
    assert len(table.unused_folders()) == 3
    table.discard_superseded(spare=1)
    (stale_partition_in_active_write,) = set(table.unused_folders()) ^ set(
        previous_run_dirs
    )
    assert stale_partition_in_active_write.endswith("day=2025-01-01")
    assert values(table.read().orderBy("day"), "n") == [4, 1]


def test_add_rejects_mismatched_key_columns(spark, table):
    table.add(counts(spark, 1), {"feed": 0})
    mismatched_table = TotalsTable(
        spark, str(table.folder), {"day": "date"}, table.measures, ["day"]
    )
    with pytest.raises(ValueError, match="keyed by"):
        mismatched_table.add(counts(spark, 1), {"feed": 1})
