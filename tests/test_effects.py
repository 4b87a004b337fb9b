"""Test effect estimates against dense dummy-variable regressions on both sparse and balanced panels."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from cordonlens import DateRange, Study
from cordonlens.operators import causal
from cordonlens.plans.effects import queries
from tests.compare import (
    as_pandas,
    assert_same_rows,
    run_reference_sql,
    prefetch_queries,
)
from tests.dense_regression import GROUPS, fit_dense_ols, group_effects

SPECS = {"plain": False, "with trends": True}


@pytest.fixture(scope="module", params=["tiny_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def result_of(spark, data_dir):
    estimators = [
        query
        for name, query in vars(queries).items()
        if name.startswith(("did_", "event_"))
    ]
    with prefetch_queries(spark, data_dir, estimators) as results:
        yield results


@pytest.fixture(scope="module")
def trips(data_dir):
    clean_trips = run_reference_sql(data_dir, "clean_trips")
    control_zones = run_reference_sql(data_dir, "zone_dimension").query("is_control")[
        "locationid"
    ]
    is_uptown = clean_trips["trip_group"].eq("outside") & clean_trips["pu_zone"].isin(
        control_zones
    )
    return clean_trips.assign(
        year=pd.to_datetime(clean_trips["trip_date"]).dt.year,
        grp=clean_trips["trip_group"],
        in_uptown_panel=clean_trips["trip_group"].isin(GROUPS) | is_uptown,
    )


def build_panel(trips: pd.DataFrame, unit_col: str = "grp") -> pd.DataFrame:
    grouped = trips.groupby(["trip_date", unit_col])
    count = grouped.size()
    sums = grouped[
        ["rider_cost", "base_fare", "miles", "driver_pay", "trip_seconds"]
    ].sum(min_count=1)
    hours = sums["trip_seconds"] / 3600
    outcomes = {
        "trips": count,
        "avg_cost": sums["rider_cost"] / count,
        "avg_base_fare": sums["base_fare"] / count,
        "mph": sums["miles"] / hours,
        "pay_hr": sums["driver_pay"] / hours,
    }
    return pd.DataFrame(outcomes).reset_index()


def build_outside_panel(
    trips: pd.DataFrame, start_year: int = 2024, end_year: int = 2025
) -> pd.DataFrame:
    return build_panel(
        trips.query(
            f"company == 'Uber' and grp != 'boundary' and {start_year} <= year <= {end_year}"
        )
    )


def build_uptown_panel(trips: pd.DataFrame, company: str = "Uber") -> pd.DataFrame:
    return build_panel(
        trips.query(
            f"company == '{company}' and in_uptown_panel and 2024 <= year <= 2025"
        )
    )


def assert_estimates(actual, *expected: pd.DataFrame) -> None:
    actual = as_pandas(actual)
    assert_same_rows(
        actual, pd.concat(expected)[list(actual)], tolerance=1e-6, check_types=False
    )


def fit_zone_panel_models(data_dir: str, trips: pd.DataFrame, window: DateRange):
    tolled, boundary = (
        run_reference_sql(data_dir, f"{name}_zones")["locationid"]
        for name in ("tolled", "boundary")
    )
    focal_trips = trips[
        trips["company"].eq("Uber")
        & trips["trip_date"].between(window.first, window.last)
    ]
    panel = build_panel(focal_trips[~focal_trips["pu_zone"].isin(boundary)], "pu_zone")
    for outcome in ("trips", "avg_cost", "mph", "pay_hr"):
        cells = panel[panel[outcome] > 0]
        zones, days = cells["pu_zone"], cells["trip_date"]
        treated = zones.isin(tolled) & (days >= date(2025, 1, 5))
        fit = fit_dense_ols(
            np.log(cells[outcome]), [treated], [zones, days], zones, small_sample=False
        )
        yield fit.assign(outcome=outcome)


def make_synthetic_panel(
    start_date: str, end_date: str, noise: float, groups=(*GROUPS, "control")
) -> pd.DataFrame:
    """Generate a panel with common day effects and a 10% drop in treated groups' trips once the toll starts."""
    rng = np.random.default_rng(3)
    rows = [
        (
            day.date(),
            group,
            level
            * scale
            * (0.9 if group != "control" and day >= pd.Timestamp("2025-01-05") else 1),
        )
        for day in pd.date_range(start_date, end_date)
        for level in [rng.uniform(500, 1500)]
        for scale, group in enumerate(groups, 1)
    ]
    panel = pd.DataFrame(rows, columns=["trip_date", "grp", "trips"])
    return panel.assign(trips=panel["trips"] * np.exp(rng.normal(0, noise, len(panel))))


def effects_on(spark, panel: pd.DataFrame) -> pd.DataFrame:
    return as_pandas(
        causal.estimate_group_effects(spark.createDataFrame(panel), Study())
    ).set_index("grp")


def test_recovers_known_treatment_effect(spark):
    effects = effects_on(
        spark, make_synthetic_panel("2024-01-01", "2025-12-31", noise=0.02)
    )
    assert effects["effect_pct"].between(-10.6, -9.4).all()
    assert (effects["p_value"] < 1e-6).all()


def test_perfect_fit_has_null_p_value(spark):
    effects = effects_on(
        spark, make_synthetic_panel("2024-11-01", "2025-03-01", noise=0)
    )
    assert effects["effect_pct"].tolist() == pytest.approx([-10] * 3)
    assert (effects["se"] == 0).all() and effects["p_value"].isna().all()


@pytest.mark.parametrize(
    "first, groups, identified",
    [
        ("2024-11-01", ("inside", "control"), ["inside"]),
        ("2024-11-01", GROUPS, []),
        ("2025-01-05", (*GROUPS, "control"), []),
    ],
    ids=["absent groups", "no control", "no days before the toll"],
)
def test_unidentified_effects_are_null(spark, first, groups, identified):
    effects = effects_on(spark, make_synthetic_panel(first, "2025-03-01", 0.02, groups))
    assert list(effects.index) == list(GROUPS)
    assert (
        list(
            effects.dropna(
                subset=["coef", "se", "effect_pct", "p_value"], how="all"
            ).index
        )
        == identified
    )


def test_saturated_fit_has_effects_but_null_standard_errors(spark):
    effects = effects_on(
        spark, make_synthetic_panel("2024-12-29", "2025-01-05", noise=0.02)
    )
    assert effects["effect_pct"].notna().all()
    assert effects[["se", "ci_low", "ci_high", "p_value"]].isna().all(axis=None)


def test_excludes_non_positive_outcomes(spark):
    panel = make_synthetic_panel("2024-11-01", "2025-03-01", noise=0.02)
    panel.loc[[3, 40], "trips"] = 0, -2
    effects = effects_on(spark, panel)
    assert (effects["cells"] == len(panel) - 2).all()
    assert effects["se"].tolist() == pytest.approx(group_effects(panel)["se"].tolist())


def test_batched_sparse_panel_fits_match_dense_regression(spark):
    """Sparse panels with small counts cover every degenerate case: rank deficiency, saturation and perfect fits."""
    rng = np.random.default_rng(11)
    balanced_panel = make_synthetic_panel("2024-12-09", "2025-02-02", noise=0)
    panels = {}
    for panel_id in range(150):
        cells = balanced_panel.sample(frac=rng.uniform(0.1, 0.6), random_state=panel_id)
        panels[panel_id] = cells.assign(
            panel=panel_id, trips=1 + rng.poisson(rng.choice([0.03, 1]), len(cells))
        )

    panels_df = spark.createDataFrame(pd.concat(panels.values()))
    effects_df = causal.estimate_group_effects(
        panels_df, Study(), specs=list(SPECS), by={"panel": list(panels)}
    )
    expected = pd.concat(
        group_effects(panel, trends=trends).assign(panel=panel_id, spec=spec)
        for panel_id, panel in panels.items()
        for spec, trends in SPECS.items()
    )
    assert (
        expected["coef"].isna().any()
        and (expected["se"] < 1e-10).any()
        and expected["p_value"].notna().any()
    )
    assert_estimates(
        effects_df.select("panel", "spec", "grp", "cells", "coef", "se", "p_value"),
        expected,
    )
