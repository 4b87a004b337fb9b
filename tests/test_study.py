"""End-to-end CLI tests for the study pipeline: output files and dependencies between stages."""

import json
from contextlib import redirect_stdout
from functools import partial
from inspect import signature
from io import StringIO
from pathlib import Path
from shutil import copy, copytree
from threading import Barrier

import pandas as pd
import pytest

from cordonlens.cli import main
from cordonlens.jobs import reports, whole_study
from cordonlens.plans.dashboard import queries as dashboard
from cordonlens.plans.effects import queries as effects
from cordonlens.plans.forecast import queries as forecasts
from cordonlens.plans.segments import queries as segments
from tests.compare import as_pandas, assert_same_rows, prefetch_queries
from tests.made_up import QUICK_MODELS, QUICK_STUDY

# Estimate reports as (report, output folder, query that computes the same rows directly from raw trips).
ESTIMATES = [
    (reports.DID_TRIPS, "results", effects.did_trips),
    (reports.DID_ROBUSTNESS, "results", effects.did_robustness),
    (reports.DID_KPIS, "results", effects.did_kpis),
    (reports.DID_BASE_FARE, "results", effects.did_base_fare),
    (reports.EVENT_STUDY, "results", effects.event_study),
    (reports.FORECAST_EFFECTS, "results", forecasts.run_counterfactual_study),
    (reports.FORECAST_PLACEBO, "results", forecasts.counterfactual_placebo),
    (reports.WEEKLY_FORECAST, "results", forecasts.counterfactual_weekly_totals),
    (reports.ZONE_CLUSTERS, "results", segments.run_zone_clustering),
    (reports.ACTUAL_VS_FORECAST, "dashboard", dashboard.weekly_actual_vs_forecast),
    (reports.EFFECTS_PANEL, "dashboard", dashboard.effects_panel),
]


def run(*args, expect: int = 0) -> str:
    with redirect_stdout(StringIO()) as stdout:
        assert main([str(arg) for arg in args]) == expect
    return stdout.getvalue()


@pytest.fixture(scope="module")
def settings(tmp_path_factory):
    path = tmp_path_factory.mktemp("settings") / "study.json"
    path.write_text(
        json.dumps({"min_zone_trips": 10, "min_same_zone_trips": 1, **QUICK_MODELS})
    )
    return "--study", path


@pytest.fixture(scope="module")
def output(spark, small_dir, settings, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("study")
    label_args = "--cluster-name", "0=Losing, fast", "--note", "1=Since January"
    run(
        "study",
        "--raw",
        small_dir,
        "--zones",
        small_dir,
        "--output",
        output_dir,
        *label_args,
        *settings,
    )
    return output_dir


@pytest.fixture(scope="module")
def result_of(spark, small_dir):
    queries = [
        dashboard.run_whole_study,
        dashboard.export_dashboard,
        effects.run_causal_study,
        dashboard.kpi_tiles,
    ]
    queries += [
        segments.learned_cluster_area_counts,
        segments.learned_cluster_busiest_zones,
    ]
    configured_queries = {
        query: (
            partial(query, study=QUICK_STUDY)
            if "study" in signature(query).parameters
            else query
        )
        for query in queries + [query for _, _, query in ESTIMATES]
    }
    with prefetch_queries(spark, small_dir, configured_queries.values()) as get_result:
        yield lambda query: get_result(configured_queries[query])


def read_report(spark, report, folder: Path) -> pd.DataFrame:
    return as_pandas(report.read(spark, str(folder)))


@pytest.mark.parametrize(
    "report, folder, query", ESTIMATES, ids=[report.name for report, _, _ in ESTIMATES]
)
def test_summary_estimates_match_raw_trip_estimates(
    spark, result_of, output, report, folder, query
):
    expected = as_pandas(result_of(query)).round(report.decimals or 12)
    assert_same_rows(read_report(spark, report, output / folder), expected)


def test_causal_query_combines_rows_from_four_reports(result_of, output):
    combined = as_pandas(result_of(effects.run_causal_study)).set_index(
        ["report", "outcome", "spec", "term"]
    )
    report_dfs = {
        name: pd.read_csv(output / "results" / f"{name}.csv")
        for name in combined.index.unique("report")
    }
    assert (
        combined.index.is_unique
        and len(combined) == sum(map(len, report_dfs.values())) == 3 + 35 + 6 + 24
    )

    trip_effects = report_dfs["did_trips"].set_index("term")[
        ["effect_pct", "ci_low_pct", "ci_high_pct", "p_value"]
    ]
    assert (
        combined.loc["did_trips", "trips", "plain", "inside"].tolist()
        == trip_effects.loc["inside_post"].tolist()
    )
    january = combined.loc["event_study", "trips", "plain", "2025-01"].dropna()
    assert january.tolist() == pytest.approx(
        report_dfs["event_study"].set_index("month").loc["2025-01-01"].tolist()
    )


def test_cluster_areas_and_busiest_zones_match_zone_clusters_report(
    spark, result_of, output
):
    zones = read_report(spark, reports.ZONE_CLUSTERS, output / "results")
    areas = result_of(segments.learned_cluster_area_counts)
    busiest = result_of(segments.learned_cluster_busiest_zones)
    assert_same_rows(
        read_report(spark, reports.CLUSTER_AREAS, output / "results"),
        areas.drop("zone_ids"),
    )
    assert_same_rows(
        read_report(spark, reports.CLUSTER_BUSIEST_ZONES, output / "results"),
        busiest.drop("member_ids"),
    )
    assert (
        len(busiest) == zones["cluster"].nunique()
        and len(areas) == len(busiest) * zones["area"].nunique()
    )
    for cell in areas.to_pylist():
        members = zones.loc[
            zones["cluster"].eq(cell["cluster"]) & zones["area"].eq(cell["area"]),
            "locationid",
        ]
        assert (cell["zones"], cell["zone_ids"]) == (len(members), sorted(members))
    for row in busiest.to_pylist():
        members = zones[zones["cluster"] == row["cluster"]].sort_values(
            "trips_2024", ascending=False, kind="stable"
        )
        assert (
            row["member_ids"] == members["locationid"].tolist()
            and row["trips_2024"] == members["trips_2024"][:5].sum()
        )
        assert row["zone_names"] == ", ".join(members["zone_name"][:5].dropna())


def test_geojson_includes_all_zone_geometries_with_cluster_names(small_dir, output):
    features = json.loads((output / "dashboard" / "zones_map.geojson").read_bytes())[
        "features"
    ]
    shapes = pd.read_parquet(Path(small_dir) / "zone_shapes.parquet")
    expected = zip(
        shapes["locationid"],
        shapes["zone_name"],
        [json.loads(text or "null") for text in shapes.geometry],
    )
    actual = [
        (
            feat["properties"]["locationid"],
            feat["properties"]["zone_name"],
            feat["geometry"],
        )
        for feat in features
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert {"Losing, fast", "Cluster 1", "Too few trips"} <= {
        feat["properties"]["segment_name"] for feat in features
    }


def test_rerun_reuses_summary_and_is_idempotent(small_dir, settings, output, tmp_path):
    rerun_dir = copytree(output, tmp_path / "study")
    summary_files = sorted((rerun_dir / "summary").rglob("*"))
    (rerun_dir / "dashboard" / "kpi_tiles.csv").write_text(
        "left over from a stopped run"
    )
    label_args = "--cluster-name", "0=Losing, fast", "--note", "1=Since January"
    stdout = run(
        "study",
        "--raw",
        small_dir,
        "--zones",
        small_dir,
        "--output",
        rerun_dir,
        *label_args,
        *settings,
    )

    assert sorted((rerun_dir / "summary").rglob("*")) == summary_files
    assert {
        "cluster_profile",
        "demand_fit",
        "opportunity_totals",
        "dashboard_outputs",
    } <= set(stdout.splitlines())
    for path in output.rglob("*.csv"):
        assert_same_rows(
            pd.read_csv(rerun_dir / path.relative_to(output)), pd.read_csv(path)
        )


def test_export_writes_nothing_when_upstream_output_is_missing(
    small_dir, output, tmp_path, caplog
):
    dir_args = (
        "--summary",
        output / "summary",
        "--zones",
        small_dir,
        "--results",
        tmp_path,
        "--output",
        tmp_path / "out",
    )
    run("export", *dir_args, "--grouping", "planned", expect=1)
    assert "did_kpis.csv is not in" in caplog.text and not (tmp_path / "out").exists()


def test_cli_rejects_malformed_month(capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "build-summary",
                "--raw",
                "x",
                "--zones",
                "x",
                "--summary",
                "x",
                "--month",
                "2025-1",
            ]
        )
    assert "invalid month" in capsys.readouterr().err


def test_stages_run_in_dependency_order_and_models_fit_concurrently(
    spark, tmp_path, monkeypatch
):
    dependencies = {
        "causal_study": {"ingest"},
        "forecast_study": {"ingest"},
        "zone_clustering": {"ingest"},
        "demand_study": {"zone_clustering"},
        "positioning": {"zone_clustering"},
        "dashboard_export": {"causal_study", "forecast_study", "zone_clustering"},
    }
    completed = set()
    fit_barrier = Barrier(2, timeout=10)

    def run_stub_stage(name: str, *_) -> dict:
        assert dependencies[name] <= completed
        if name in ("forecast_study", "demand_study"):
            fit_barrier.wait()
        completed.add(name)
        return {name: None}

    for name in dependencies:
        monkeypatch.setattr(
            getattr(whole_study, name), "run", partial(run_stub_stage, name)
        )
    monkeypatch.setattr(
        whole_study.ingest, "build_summary", lambda *_: completed.add("ingest")
    )
    monkeypatch.setattr(
        whole_study.zone_clustering, "learned_grouping", lambda *_: None
    )
    monkeypatch.setattr(whole_study.zone_clustering, "cluster_names", lambda *_: None)
    assert list(whole_study.run(spark, "raw", "zones", str(tmp_path))) == list(
        dependencies
    )
