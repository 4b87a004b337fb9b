"""Tests for jobs that run on a stored summary: compaction, regrouping, reporting and incremental scoring."""

from datetime import date, datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from cordonlens.functions.dates import month_range
from cordonlens.jobs import compaction, forecast_refresh, regrouping, summary_audit
from cordonlens.jobs.ingest import Ingest, build_summary
from cordonlens.operators import forecast
from cordonlens.plans.audits.queries import write_summary_reports
from cordonlens.plans.forecast.queries import counterfactual_daily_forecast
from cordonlens.sources.paths import Location, MissingInputError
from cordonlens.sources.summary_store import SummaryStore
from tests.compare import as_pandas, assert_same_rows, values
from tests.made_up import QUICK_STUDY, make_taxi_row, make_rideshare_row, write_tables

JANUARY, FEBRUARY, MARCH = (datetime(2025, month, 15, 12) for month in (1, 2, 3))


def get_file_mtimes(folder: Path) -> dict:
    return {
        path.relative_to(folder): path.stat().st_mtime_ns
        for path in folder.rglob("*")
        if path.is_file()
    }


@pytest.fixture
def data_dir(spark, tmp_path):
    late_rows = [
        make_rideshare_row(pickup, file_month=date(2025, 3, 1))
        for pickup in (JANUARY, FEBRUARY)
    ]
    rideshare_rows = [
        *[make_rideshare_row(JANUARY)] * 3,
        make_rideshare_row(MARCH, dolocationid=2),
        *late_rows,
    ]
    return write_tables(
        spark,
        tmp_path / "data",
        rideshare_rows,
        [make_taxi_row(JANUARY, cbd_congestion_fee=-4.5)],
    )


def test_compaction_leaves_one_file_per_partition_after_interrupt_or_rerun(
    spark, data_dir, tmp_path, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    summary_dir = str(tmp_path / "summary")
    output_dir = tmp_path / "plain"
    store = build_summary(spark, data_dir, data_dir, summary_dir)
    assert_same_rows(compaction.run(spark, summary_dir, str(output_dir)), store.read())

    Ingest.at(spark, data_dir, data_dir, summary_dir).merge_late_trips()
    mtimes_before = get_file_mtimes(output_dir)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Location, "move_to", raise_interrupt)
        compaction.run(spark, summary_dir, str(output_dir))
    assert get_file_mtimes(output_dir) == mtimes_before

    assert_same_rows(compaction.run(spark, summary_dir, str(output_dir)), store.read())
    assert [path.name for path in get_file_mtimes(output_dir)] == [
        compaction.PARTITION_FILE
    ] * 4
    assert (
        sum(values(spark.read.parquet(str(output_dir)), "trips"))
        == pd.read_parquet(output_dir)["trips"].sum()
        == 7
    )


def test_regrouping_matches_full_rebuild_with_new_zone_sets(spark, data_dir, tmp_path):
    routes_dir = str(tmp_path / "routes")
    zones_dir = str(tmp_path)
    output_dir = str(tmp_path / "regrouped")
    (tmp_path / "zone_sets.csv").write_text(
        "locationid,set_name\n7,tolled\n2,boundary\n"
    )
    build_summary(spark, data_dir, data_dir, routes_dir, by_route=True)
    mtimes_before = get_file_mtimes(tmp_path / "routes")
    group_moves_df = regrouping.run(spark, routes_dir, zones_dir, output_dir)[
        "group_moves"
    ]
    assert sorted(
        map(tuple, group_moves_df.select("old_group", "new_group", "trips").collect())
    ) == [
        ("entering", "boundary", 1),
        ("entering", "exiting", 3),
        ("inside", "boundary", 1),
    ]
    rebuilt_store = build_summary(spark, data_dir, zones_dir, str(tmp_path / "rebuilt"))
    assert_same_rows(SummaryStore(spark, output_dir).read(), rebuilt_store.read())
    assert SummaryStore(spark, output_dir).built_units() == rebuilt_store.built_units()
    assert get_file_mtimes(tmp_path / "routes") == mtimes_before
    with pytest.raises(FileExistsError):
        regrouping.run(spark, routes_dir, data_dir, output_dir)
    with pytest.raises(MissingInputError, match="without do_zone"):
        regrouping.run(spark, output_dir, zones_dir, str(tmp_path / "again"))


def test_reports_round_half_away_from_zero_and_overwrite_existing_files(
    spark, data_dir, tmp_path
):
    build_summary(spark, data_dir, data_dir, str(tmp_path / "summary"))
    for month, expected_tolls in (("2025-03", [2]), ("2025-01", [5, -5])):
        summary_audit.write(spark, str(tmp_path / "summary"), str(tmp_path), month)
        assert (
            pd.read_csv(tmp_path / "audit_one_month.csv")["toll"].tolist()
            == expected_tolls
        )


def test_incremental_scoring_reuses_saved_model_and_is_idempotent(
    spark, small_dir, tmp_path, monkeypatch
):
    def run_refresh() -> pd.DataFrame:
        dir_args = (
            summary_dir,
            small_dir,
            str(tmp_path / "model"),
            str(tmp_path / "effects"),
        )
        return as_pandas(
            forecast_refresh.run(spark, *dir_args, QUICK_STUDY)["monthly_effects"]
        )

    daily_df = counterfactual_daily_forecast(spark, small_dir, QUICK_STUDY).where(
        "trip_date >= '2025-01-05'"
    )
    daily_df = as_pandas(daily_df.selectExpr("*", "trunc(trip_date, 'month') AS month"))
    summary_dir = str(tmp_path / "summary")
    build_summary(
        spark,
        small_dir,
        small_dir,
        summary_dir,
        months=month_range("2023-01", "2025-06"),
    )
    assert run_refresh()["month"].max() == date(2025, 6, 1)

    monkeypatch.delattr(forecast, "fit_before")
    build_summary(spark, small_dir, small_dir, summary_dir)
    mtimes_before = get_file_mtimes(tmp_path)
    effects = run_refresh()
    mtimes_after = get_file_mtimes(tmp_path)
    expected = (
        daily_df.assign(scored_in_run=1 + (daily_df["month"] >= date(2025, 7, 1)))
        .groupby(["month", "grp", "scored_in_run"], as_index=False)
        .agg(
            days=("trips", "size"),
            actual=("trips", "sum"),
            predicted=("predicted", "sum"),
        )
        .eval("effect_trips = actual - predicted")
        .eval("effect_pct = 100 * (actual / predicted - 1)")
    )
    assert_same_rows(effects, expected, check_types=False)
    assert_same_rows(run_refresh(), effects)
    assert (
        mtimes_before.items()
        < mtimes_after.items()
        == get_file_mtimes(tmp_path).items()
    )


def test_refresh_returns_actuals_with_null_predictions_without_training_data(
    spark, data_dir, tmp_path
):
    (Path(data_dir) / "zone_lookup.csv").write_text("locationid,borough,zone_name\n")
    summary_dir, model_dir, effects_dir = (
        str(tmp_path / name) for name in ("summary", "model", "effects")
    )
    build_summary(spark, data_dir, data_dir, summary_dir)
    effects_df = forecast_refresh.run(
        spark, summary_dir, data_dir, model_dir, effects_dir
    )["monthly_effects"]
    assert sorted(tuple(row)[4:] for row in effects_df.collect()) == [
        (1, None, None, None),
        (3, None, None, None),
    ]
