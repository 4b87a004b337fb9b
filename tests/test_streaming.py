"""Tests that streams count each trip exactly once, regardless of arrival order, batching and restarts."""

import os
from datetime import date, datetime
from itertools import count
from shutil import copytree, ignore_patterns

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cordonlens.jobs.ingest import Ingest, build_summary
from cordonlens.sources.schemas import DATASETS, FEE_COLUMN, RIDESHARE, TAXI
from cordonlens.streaming import monitors
from tests.compare import assert_same_rows, values
from tests.made_up import (
    make_taxi_row,
    make_raw_df,
    make_rideshare_row,
    write_rows,
    write_tables,
)

EARLY = datetime(2025, 1, 10, 8)
LATE = datetime(2025, 2, 20, 8)


class StreamHarness:
    """Manages a landing directory. Each `catch_up` call starts a new monitor to simulate a restart."""

    def __init__(self, spark, base_dir, kind):
        self.spark = spark
        self.folder = base_dir
        self.kind = kind
        self.numbers = count()
        self.zones_dir = write_tables(spark, base_dir / "zones", [], [])
        (base_dir / "zones" / "zone_lookup.csv").write_text(
            "locationid,borough,zone_name\n9,Manhattan,Uptown\n"
        )
        for dataset in DATASETS:
            (base_dir / "landing" / dataset).mkdir(parents=True)

    def deliver(self, dataset: str, *rows: dict):
        path = self.folder / "landing" / dataset / f"{next(self.numbers)}.parquet"
        write_rows(self.spark, dataset, list(rows), path)
        return path

    def catch_up(self):
        monitor = self.kind(self.spark, self.zones_dir, str(self.folder / "totals"))
        monitor.start(
            str(self.folder / "landing"), files_per_batch=1
        ).awaitTermination()
        return monitor.result()

    def forget_last_commit(self) -> None:
        """Delete the latest checkpoint commit to simulate a crash just after the batch was written to the sink."""
        commits_dir = self.folder / "totals" / "_checkpoint" / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def test_streaming_summary_matches_batch_summary(spark, tmp_path):
    wrong_month_row = make_rideshare_row(EARLY, file_month=date(2025, 2, 1))
    rideshare_rows = [
        make_rideshare_row(LATE),
        make_rideshare_row(EARLY, driver_pay=None),
        make_rideshare_row(EARLY),
        wrong_month_row,
        make_rideshare_row(LATE),
    ]
    taxi_rows = [make_taxi_row(LATE), make_taxi_row(LATE, tip_amount=None)]
    stream = StreamHarness(spark, tmp_path, monitors.HourlySummary)
    stream.deliver(RIDESHARE, *rideshare_rows[:2])
    stream.deliver(TAXI, taxi_rows[0])
    stream.deliver(RIDESHARE, rideshare_rows[3])
    assert sum(values(stream.catch_up(), "trips")) == 3

    stream.deliver(RIDESHARE, rideshare_rows[2], rideshare_rows[4])
    stream.deliver(TAXI, taxi_rows[1])
    stream.catch_up()
    stream.forget_last_commit()
    data_dir = write_tables(spark, tmp_path / "data", rideshare_rows, taxi_rows)
    assert_same_rows(
        stream.catch_up(),
        build_summary(spark, data_dir, data_dir, str(tmp_path / "built")).read(),
    )

    with pytest.raises(ValueError, match="both monthly files and a stream"):
        Ingest.at(spark, data_dir, data_dir, str(tmp_path / "totals")).refresh()


def test_late_arriving_trips_update_cumulative_revenue_despite_old_file_mtime(
    spark, tmp_path
):
    stream = StreamHarness(spark, tmp_path, monitors.TollRevenue)
    stream.deliver(
        RIDESHARE,
        make_rideshare_row(LATE),
        make_rideshare_row(LATE, hvfhs_license_num="HV0004"),
    )
    assert values(stream.catch_up(), "revenue_to_date") == [1.5]

    stream.forget_last_commit()
    os.utime(
        stream.deliver(RIDESHARE, make_rideshare_row(EARLY), make_rideshare_row(EARLY)),
        (1e9, 1e9),
    )
    assert values(stream.catch_up().orderBy("trip_date"), "revenue_to_date") == [
        3.0,
        4.5,
    ]


def test_infers_month_from_file_name_and_allows_missing_fee_column(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, monitors.TollRevenue)
    raw_table = (
        make_raw_df(spark, TAXI, [make_taxi_row(EARLY), make_taxi_row(LATE)])
        .drop("file_month", FEE_COLUMN)
        .toArrow()
    )
    pq.write_table(
        raw_table, tmp_path / "landing" / TAXI / "yellow_tripdata_2025-02.parquet"
    )
    assert [tuple(row) for row in stream.catch_up().collect()] == [
        (LATE.date(), "Yellow", 1, 0, 0.0, 0.0)
    ]

    pq.write_table(raw_table, tmp_path / "landing" / TAXI / "undated.parquet")
    with pytest.raises(Exception, match="cannot tell the month of undated.parquet"):
        stream.catch_up()


def test_streaming_matches_batch_with_schema_drift(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, monitors.HourlySummary)
    for pickup, type_overrides in (
        (EARLY, {}),
        (LATE, {"airport_fee": "bigint", "PULocationID": "double"}),
    ):
        raw_df = make_raw_df(
            spark, RIDESHARE, [make_rideshare_row(pickup, airport_fee=2.0)]
        ).drop("file_month")
        drifted_df = raw_df.withColumns(
            {
                name: F.col(name).cast(data_type)
                for name, data_type in type_overrides.items()
            }
        )
        pq.write_table(
            drifted_df.toArrow(),
            tmp_path / "landing" / RIDESHARE / f"fhvhv_tripdata_{pickup:%Y-%m}.parquet",
        )
    batch_df = build_summary(
        spark, str(tmp_path / "landing"), stream.zones_dir, str(tmp_path / "built")
    ).read()
    assert values(batch_df, "sum_rider_cost") == [29.75, 29.75]
    assert_same_rows(stream.catch_up(), batch_df)


def test_populated_table_rejects_new_checkpoint(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, monitors.TollRevenue)
    write_rows(
        spark,
        RIDESHARE,
        [make_rideshare_row(LATE)],
        tmp_path / "landing" / RIDESHARE / "odd name [1] 100%.parquet",
    )
    assert values(stream.catch_up(), "trips") == [1]
    copy_dir = copytree(
        tmp_path / "totals", tmp_path / "copy", ignore=ignore_patterns("_checkpoint")
    )
    with pytest.raises(ValueError, match="was fed by stream"):
        monitors.TollRevenue(spark, stream.zones_dir, str(copy_dir)).start(
            str(tmp_path / "landing")
        )


def test_flags_zone_when_toll_share_contradicts_its_zone_set(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, monitors.ZoneTollShare)
    stream.deliver(
        RIDESHARE,
        make_rideshare_row(LATE, pulocationid=1),
        make_rideshare_row(LATE),
        make_rideshare_row(datetime(2025, 1, 4), pulocationid=1),
    )
    assert [tuple(row)[2:] for row in stream.catch_up().collect()] == [
        (1, 1, "tolled", "tolled", False)
    ]

    stream.deliver(
        RIDESHARE,
        make_rideshare_row(
            LATE, pulocationid=1, cbd_congestion_fee=None, trip_miles=0.0
        ),
    )
    assert [tuple(row)[2:] for row in stream.catch_up().collect()] == [
        (2, 1, "boundary", "tolled", True)
    ]


def test_daily_ratios_are_null_until_control_trips_arrive(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, monitors.DailyControlRatio)
    assert stream.catch_up().isEmpty()
    stream.deliver(RIDESHARE, make_rideshare_row(LATE))
    assert [tuple(row)[1:] for row in stream.catch_up().collect()] == [
        ("entering", 1, 12.0, None, None, None, None)
    ]

    stream.deliver(
        RIDESHARE,
        *[make_rideshare_row(LATE, pulocationid=9, dolocationid=7, trip_miles=1.0)] * 2,
    )
    assert [tuple(row)[1:] for row in stream.catch_up().collect()] == [
        ("entering", 1, 12.0, 2, 4.0, 0.5, 3.0)
    ]
