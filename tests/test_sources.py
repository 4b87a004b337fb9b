"""Tests for file round trips and for reading raw files with schema drift as one table."""

import csv
import json
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cordonlens.functions.dates import month_range
from cordonlens.jobs.ingest import build_summary
from cordonlens.runtime import create_literal_df
from cordonlens.sources import geojson
from cordonlens.sources.csv_files import CsvReport
from cordonlens.sources.paths import Location, MissingInputError
from cordonlens.sources.raw_trips import DatasetMonth, open_raw_trips
from cordonlens.sources.schemas import FEE_COLUMN, RIDESHARE, TAXI
from cordonlens.sources.zone_tables import ZoneTables
from tests.compare import values
from tests.made_up import make_raw_df, make_rideshare_row, write_tables

# Synthetic names covering quoting, escaping, encoding and null edge cases.
NAMES = [
    "Upper, Lower",
    'The "Old" Town',
    " padded ",
    "back\\slash\\",
    "Peñón 東市場",
    "two\nlines",
    "#1",
    "",
    None,
]
NAMES += ["dos\r\nlines", "mac\rlines", "\ttabbed\t", " ", '"', '""', "NULL"]
REPORT = CsvReport(
    "names", "n int, name string, value double", order=("-n",), decimals=2
)


def make_report_frame(spark, names=NAMES):
    return create_literal_df(
        spark, [(n, name, n / 8 or None) for n, name in enumerate(names)], REPORT.schema
    )


def test_csv_report_preserves_text_and_nulls_and_is_sorted_and_rounded(spark, tmp_path):
    REPORT.write(make_report_frame(spark).repartition(3), str(tmp_path))
    loaded_df = REPORT.read(spark, str(tmp_path))
    assert values(loaded_df, "name") == NAMES[::-1]
    assert values(loaded_df, "value")[-4:] == [0.38, 0.25, 0.12, None]

    with open(tmp_path / "names.csv", encoding="utf-8", newline="") as file:
        rows = list(csv.DictReader(file))
    assert [row["name"] for row in rows] == [name or "" for name in NAMES[::-1]]
    assert rows[-1]["value"] == ""


def test_overwrite_replaces_only_report_file(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    REPORT.write(make_report_frame(spark), str(tmp_path))
    REPORT.write(make_report_frame(spark, []), str(tmp_path))
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "names.csv",
        "notes.txt",
    ]
    assert (tmp_path / "names.csv").read_text() == "n,name,value\n"


def test_failed_write_preserves_existing_report(spark, tmp_path):
    REPORT.write(make_report_frame(spark), str(tmp_path))
    with pytest.raises(Exception, match="no luck"):
        REPORT.write(
            make_report_frame(spark).withColumn(
                "name", F.raise_error("no luck").cast("string")
            ),
            str(tmp_path),
        )
    assert [path.name for path in tmp_path.iterdir()] == ["names.csv"]
    assert REPORT.read(spark, str(tmp_path)).count() == len(NAMES)


def test_create_file_raises_if_file_exists(spark, tmp_path):
    directory = Location(spark, tmp_path)
    directory.create_file("claim", "first")
    with pytest.raises(FileExistsError):
        directory.create_file("claim", "second")
    assert (directory / "claim").read_text() == "first"


def test_store_and_reports_support_non_default_file_system(spark, tmp_path):
    """Use Hadoop ViewFs to simulate a cluster file system: it has its own URI scheme but needs no server."""
    write_tables(
        spark, tmp_path / "data", [make_rideshare_row(), make_rideshare_row()], []
    )
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.cluster.link./shared", tmp_path.as_uri()
    )
    base_uri = "viewfs://cluster/shared"
    assert values(
        build_summary(
            spark, f"{base_uri}/data", f"{base_uri}/data", f"{base_uri}/summary"
        ).read(),
        "trips",
    ) == [2]
    for names in (["old"], ["new"]):
        REPORT.write(make_report_frame(spark, names), f"{base_uri}/results")
    assert values(REPORT.read(spark, f"{base_uri}/results"), "name") == ["new"]


def test_zone_tables_read_csv_regardless_of_header_names(spark, tmp_path):
    (tmp_path / "zone_lookup.csv").write_text(
        '"Id","Borough","Zone","Extra"\n1,"Queens","Upper, Lower","x"\n2,,,\n'
    )
    zones = ZoneTables(spark, str(tmp_path))
    assert [tuple(row) for row in zones.lookup.collect()] == [
        (1, "Queens", "Upper, Lower"),
        (2, None, None),
    ]
    with pytest.raises(MissingInputError, match="zone_sets"):
        zones.sets.collect()


@pytest.mark.parametrize("count", [0, 1, len(NAMES)])
def test_geojson_round_trips_as_valid_feature_collection(spark, tmp_path, count):
    polygon = {
        "type": "Polygon",
        "coordinates": [[[0.000001, 1.5], [2.25, 1.5], [1, 3], [0.000001, 1.5]]],
    }
    geometry_strings = [json.dumps(polygon, indent=1), None, "not json"] + [
        json.dumps(polygon)
    ] * len(NAMES)
    rows = list(zip(range(count), NAMES, geometry_strings))
    geojson.write_features(
        create_literal_df(spark, rows, "n int, name string, geometry string"),
        str(tmp_path),
        "map.json",
    )

    expected = [(n, name, None if n in (1, 2) else polygon) for n, name, _ in rows]
    features = [
        {"type": "Feature", "properties": {"n": n, "name": name}, "geometry": geometry}
        for n, name, geometry in expected
    ]
    assert json.loads((tmp_path / "map.json").read_bytes()) == {
        "type": "FeatureCollection",
        "features": features,
    }
    loaded_rows = geojson.read_features(
        spark, str(tmp_path / "map.json"), "n int, name string"
    ).collect()
    assert [
        (n, name, geometry_json and json.loads(geometry_json))
        for n, name, geometry_json in loaded_rows
    ] == expected


@pytest.mark.parametrize(
    "name", ["fhvhv_tripdata_{}.parquet", "fhvhv/month={}/part-0.parquet"]
)
def test_monthly_files_with_schema_drift_are_read_as_one_table(spark, tmp_path, name):
    canonical_df = make_raw_df(spark, RIDESHARE, [make_rideshare_row()])
    base_table = canonical_df.drop("file_month").toArrow()
    type_overrides = {
        "pulocationid": pa.int32(),
        "trip_time": pa.float64(),
        "pickup_datetime": pa.timestamp("ms"),
    }
    tables_by_month = {
        "2024-11": base_table.drop_columns(FEE_COLUMN),
        "2024-12": base_table.cast(
            pa.schema(
                (field.name, type_overrides.get(field.name, field.type))
                for field in base_table.schema
            )
        ),
        "2025-01": base_table.append_column("unheard_of", [["x"]]),
        "2025-02": base_table.rename_columns(
            [column.upper() for column in base_table.column_names]
        ),
    }
    raw_dir = tmp_path / "copy of 2020-05"
    for month, table in tables_by_month.items():
        path = raw_dir / name.format(month)
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(table, path)
    (raw_dir / "fhvhv_tripdata_2025-03.parquet.part").write_text("still downloading")

    source = open_raw_trips(spark, str(raw_dir))
    trips_df = source.read(RIDESHARE).orderBy("file_month")
    assert trips_df.drop("has_fee_column").dtypes == canonical_df.dtypes
    assert [f"{month:%Y-%m}" for month in values(trips_df, "file_month")] == list(
        tables_by_month
    )
    assert values(trips_df, FEE_COLUMN) == [None, 1.5, 1.5, 1.5]
    assert values(trips_df, "has_fee_column") == [False, True, True, True]
    assert set(values(trips_df, "pickup_datetime")) == {datetime(2025, 1, 15, 12)}
    assert source.published({RIDESHARE: month_range("2025-02", "2025-09").months}) == {
        DatasetMonth(RIDESHARE, date(2025, 2, 1))
    }
    assert len(source.read(RIDESHARE, [date(2025, 1, 1)]).inputFiles()) == 1
    assert {("pulocationid", "int"), ("PULOCATIONID", "bigint")} <= set(
        source.stored_columns(RIDESHARE)
    )
    assert source.read(TAXI).isEmpty()


def test_open_raw_trips_raises_on_empty_directory(spark, tmp_path):
    with pytest.raises(MissingInputError):
        open_raw_trips(spark, str(tmp_path))
