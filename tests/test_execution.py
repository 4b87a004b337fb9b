"""Test Spark session usage and the query plan properties that determine performance at scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle

from cordonlens.models.forest import Trees
from cordonlens.operators.zones import join_zones
from cordonlens.plans.audits.queries import audit_repeated_trips
from cordonlens.plans.dashboard.queries import (
    kpi_tiles,
    monthly_toll_revenue,
    weekly_trips_by_group,
)
from cordonlens.plans.kpis.queries import before_after_kpis, daily_kpi_panel
from cordonlens.runtime import run_concurrently, get_shared_dir
from cordonlens.sources.raw_trips import TripTables
from tests.made_up import QUICK_STUDY

# These queries materialize a result or fit a model first, so that work does not appear in the returned plan.
STAGED_NAME_PATTERN = re.compile(
    "build_|run_|merge_|compact_|quarantine_|audit_summary|audit_one|zone_to_zone|zone_map|did_|event_"
)


def get_query_plan(df, capsys, mode: str = "simple") -> str:
    df.explain(mode)
    return capsys.readouterr().out


def test_date_and_validity_filters_are_pushed_down(spark, small_dir, capsys):
    plan = get_query_plan(before_after_kpis(spark, small_dir), capsys, "formatted")
    assert "GreaterThanOrEqual(file_month,2024-02-01)" in plan
    assert "LessThan(trip_miles,100.0)" in plan and "LessThan(pulocationid,264)" in plan


def test_focal_company_filter_is_pushed_down(spark, small_dir, capsys):
    assert "EqualTo(hvfhs_license_num,HV0003)" in get_query_plan(
        daily_kpi_panel(spark, small_dir), capsys, "formatted"
    )


def test_duplicate_audit_shuffles_each_dataset_once(spark, small_dir, capsys):
    plan = get_query_plan(audit_repeated_trips(spark, small_dir), capsys)
    assert (
        len(re.findall("Exchange hashpartitioning.*pulocationid", plan)) == 2
        and "Sort" not in plan
    )


def test_kpi_tiles_read_each_dataset_once(spark, tiny_dir, capsys, monkeypatch):
    read, datasets = TripTables.read, []
    monkeypatch.setattr(
        TripTables,
        "read",
        lambda tables, dataset: datasets.append(dataset) or read(tables, dataset),
    )
    assert "trips.parquet" not in get_query_plan(
        kpi_tiles(spark, tiny_dir, QUICK_STUDY), capsys, "formatted"
    )
    assert sorted(datasets) == ["fhvhv", "yellow"]


def test_unused_columns_and_joins_are_pruned(spark, small_dir, capsys):
    assert "driver_pay" not in get_query_plan(
        weekly_trips_by_group(spark, small_dir), capsys, "formatted"
    )
    assert "Join" not in get_query_plan(monthly_toll_revenue(spark, small_dir), capsys)


def test_trips_are_partially_aggregated_before_single_shuffle(spark, small_dir, capsys):
    plan = get_query_plan(daily_kpi_panel(spark, small_dir), capsys)
    plan_above_scan = plan[: plan.index("FileScan")]
    assert plan_above_scan.count("Exchange") == 1
    assert plan_above_scan.index("Exchange") < plan_above_scan.index("partial_sum")


def test_large_zone_table_is_not_broadcast(spark, capsys):
    trips_df = spark.range(10**9).toDF("pu_zone")
    zones_df = spark.range(10**8).toDF("locationid")
    assert "Broadcast" not in get_query_plan(join_zones(trips_df, zones_df), capsys)


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)


def test_task_code_is_pickled_by_value():
    assert b"Complete binary trees" in cloudpickle.dumps(Trees.blank(1, 1))


def test_concurrent_actions_inherit_local_properties_and_propagate_errors(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "test")
    assert run_concurrently(
        spark, [lambda: sc.getLocalProperty("owner"), lambda: 2]
    ) == ["test", 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])
