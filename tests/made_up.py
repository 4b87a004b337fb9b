"""Synthetic trip and zone data for tests."""

from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cordonlens.config import apply_overrides
from cordonlens.plans.inputs import STUDY
from cordonlens.runtime import create_literal_df
from cordonlens.sources.raw_trips import TRIP_TABLES
from cordonlens.sources.schemas import (
    RIDESHARE,
    TAXI,
    ZONE_SETS_SCHEMA,
    raw_trip_schema,
)

# Zones 1 and 2 are tolled, 3 is on the boundary, 4 is listed as both, and one entry is duplicated.
ZONE_SET_ROWS = [
    (1, "tolled"),
    (1, "tolled"),
    (2, "tolled"),
    (3, "boundary"),
    (4, "tolled"),
    (4, "boundary"),
]

# Use fewer trees and a higher learning rate, since the default models take minutes to fit.
QUICK_MODELS = {
    "forecast_model": {"trees": 12, "rate": 0.6},
    "demand_model": {"trees": 8, "rate": 0.6},
}
QUICK_STUDY = apply_overrides(STUDY, QUICK_MODELS)

NOON = datetime(2025, 1, 15, 12)


def make_rideshare_row(pickup: datetime = NOON, **overrides) -> dict:
    """Build a valid rideshare row whose file month matches its pickup, then apply column overrides."""
    row = {
        "file_month": pickup.date().replace(day=1),
        "hvfhs_license_num": "HV0003",
        "request_datetime": pickup - timedelta(minutes=2),
        "pickup_datetime": pickup,
        "pulocationid": 7,
        "dolocationid": 1,
        "trip_miles": 3.0,
        "trip_time": 900,
        "base_passenger_fare": 20.0,
        "tolls": 1.0,
        "bcf": 0.5,
        "sales_tax": 2.0,
        "congestion_surcharge": 2.75,
        "airport_fee": 0.0,
        "tips": 4.0,
        "driver_pay": 15.0,
        "cbd_congestion_fee": 1.5,
    }
    return row | overrides


def make_taxi_row(pickup: datetime = NOON, **overrides) -> dict:
    """Build a valid taxi row whose file month matches its pickup, then apply column overrides."""
    row = {
        "file_month": pickup.date().replace(day=1),
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": pickup + timedelta(minutes=10),
        "pulocationid": 1,
        "dolocationid": 2,
        "trip_distance": 2.0,
        "fare_amount": 12.0,
        "tip_amount": 3.0,
        "total_amount": 18.0,
        "cbd_congestion_fee": 0.75,
    }
    return row | overrides


def make_raw_df(spark: SparkSession, dataset: str, rows: list[dict]) -> DataFrame:
    return create_literal_df(
        spark, [list(row.values()) for row in rows], raw_trip_schema(dataset)
    )


def zone_sets(spark: SparkSession) -> DataFrame:
    return create_literal_df(spark, ZONE_SET_ROWS, ZONE_SETS_SCHEMA)


def write_rows(spark: SparkSession, dataset: str, rows: list[dict], path: Path) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_raw_df(spark, dataset, rows).toArrow(), path)


def write_tables(
    spark: SparkSession,
    output_dir: Path,
    rideshare_rows: list[dict],
    taxi_rows: list[dict],
) -> str:
    """Write both trip tables and the synthetic zone sets to `output_dir` and return its path."""
    write_rows(spark, RIDESHARE, rideshare_rows, output_dir / TRIP_TABLES[RIDESHARE])
    write_rows(spark, TAXI, taxi_rows, output_dir / TRIP_TABLES[TAXI])
    pq.write_table(zone_sets(spark).toArrow(), output_dir / "zone_sets.parquet")
    return str(output_dir)


def write_dirty_tables(source_dir: Path, target_dir: Path) -> str:
    """Copy a directory of tables, injecting data quality issues that real source files could have.

    Adds nulls, duplicate rows, skew (one trip makes up a third of its table), mid-month `file_month` values, and
    negative or very large zone IDs, and drops rows from the zone tables.
    """
    rng = np.random.default_rng(5)

    def rewrite_table(name: str, transform) -> None:
        table = pq.read_table(source_dir / name)
        pq.write_table(
            pa.Table.from_pylist(transform(table.to_pylist()), table.schema),
            target_dir / name,
        )

    def corrupt_trips(rows: list[dict], hot_trip: dict) -> list[dict]:
        nullable_columns = list(rows[0])[1:]
        for row, random_value in zip(rows, rng.random(len(rows))):
            if random_value < 0.2:
                row[rng.choice(nullable_columns)] = None
            elif random_value < 0.3:
                row["file_month"] = date(
                    row["file_month"].year, row["file_month"].month, 17
                )
            elif random_value < 0.32:
                row["pulocationid"] = int(rng.choice([0, -5, -(2**40), 2**40]))
        return rows + rows[::40] + [hot_trip] * (len(rows) // 2)

    hot_pickup_time = datetime(2025, 3, 9, 2, 30)
    rewrite_table(
        TRIP_TABLES[RIDESHARE],
        lambda rows: corrupt_trips(rows, make_rideshare_row(hot_pickup_time)),
    )
    rewrite_table(
        TRIP_TABLES[TAXI],
        lambda rows: corrupt_trips(rows, make_taxi_row(hot_pickup_time)),
    )
    rewrite_table(
        "zone_sets.parquet",
        lambda rows: rows * 2 + [{"locationid": 7, "set_name": "Tolled"}],
    )
    rewrite_table("zone_shapes.parquet", lambda rows: rows + rows[:5])
    for name in (
        "zone_lookup.parquet",
        "zone_segments.parquet",
        "segment_names.parquet",
    ):
        rewrite_table(
            name, lambda rows: [row for index, row in enumerate(rows) if index % 7 != 2]
        )
    return str(target_dir)
