"""Tests for the counterfactual (no-toll) forecast: data leakage, accuracy and report calculations."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cordonlens import Study
from cordonlens.operators import dashboard, forecast
from cordonlens.plans.dashboard.queries import weekly_actual_vs_forecast
from cordonlens.plans.forecast import queries
from cordonlens.runtime import materialize
from tests.compare import as_pandas, assert_same_rows, values
from tests.made_up import QUICK_STUDY as STUDY


@pytest.fixture(scope="module")
def features(spark, medium_dir):
    return materialize(queries.counterfactual_features(spark, medium_dir))


@pytest.fixture(scope="module")
def daily(spark, medium_dir):
    return as_pandas(queries.counterfactual_daily_forecast(spark, medium_dir, STUDY))


def test_model_is_unbiased_and_outperforms_group_means(daily, features):
    training = daily[daily["is_training"]]
    y = np.log(training["trips"])
    residuals = y - np.log(training["predicted"])
    assert len(daily) == features.count() and training["trip_date"].max() == date(
        2024, 12, 31
    )
    assert (np.isfinite(daily["predicted"]) & (daily["predicted"] > 0)).all()
    assert (
        np.square(residuals).sum()
        < np.square(y - y.groupby(training["grp"]).transform("mean")).sum()
    )
    assert abs(residuals.mean()) < 0.01


def test_targets_after_training_period_do_not_leak_into_fit(daily, features):
    corrupted_df = features.withColumn(
        "y", F.expr("if(trip_date < '2025-01-01', y, 99)")
    ).repartition(3)
    forecast_df = forecast.daily_forecast(
        forecast.predict_with_placebo(corrupted_df, STUDY), STUDY
    )
    assert_same_rows(forecast_df, daily)


def test_recovers_injected_effect_with_near_zero_placebo(features):
    trips_expr = "round(500 * coalesce(control_trips, 1) * (grp_code + 1) * if(trip_date < '2025-01-05', 1, 0.9))"
    synthetic_df = features.withColumn(
        "trips", F.expr(f"bigint({trips_expr})")
    ).withColumn("y", F.log("trips"))
    effects = as_pandas(forecast.estimate_adjusted_effects(synthetic_df, Study()))
    assert len(effects) == 6
    assert effects["effect_pct"].between(-11.5, -8.5).all()
    assert effects["placebo_effect_pct"].abs().max() < 1
    assert np.allclose(
        effects["adjusted_effect_pct"],
        effects["effect_pct"] - effects["placebo_effect_pct"],
    )


def test_placebo_effect_is_small_on_held_out_days(spark, medium_dir):
    placebo = as_pandas(queries.counterfactual_placebo(spark, medium_dir, STUDY))
    assert (
        sorted(placebo["grp"]) == ["entering", "exiting", "inside"]
        and (placebo["days"] == 184).all()
    )
    assert (
        placebo["placebo_effect_pct"].abs().max() < 25
        and placebo["mape_daily_pct"].max() < 30
    )
    assert np.allclose(
        placebo["placebo_effect_pct"],
        100 * (placebo["actual"] / placebo["predicted"] - 1),
    )


def test_yearly_effects_exclude_days_before_toll_start(spark, daily):
    post_toll = daily[daily["trip_date"] >= date(2025, 1, 5)]
    trip_dates = pd.to_datetime(post_toll["trip_date"]).dt
    expected = (
        post_toll.assign(
            year=trip_dates.year,
            month=trip_dates.month,
            trips=post_toll["trips"] / 1e6,
            predicted=post_toll["predicted"] / 1e6,
        )
        .groupby(["year", "grp"], as_index=False)
        .agg(
            months=("month", "nunique"),
            actual_m=("trips", "sum"),
            no_toll_m=("predicted", "sum"),
        )
        .eval("effect_pct = 100 * (actual_m / no_toll_m - 1)")
        .eval("trips_lost_k_per_month = 1000 * (no_toll_m - actual_m) / months")
    )
    assert_same_rows(
        forecast.compute_yearly_effects(spark.createDataFrame(daily), STUDY),
        expected,
        check_types=False,
    )


def test_weekly_series_drop_boundary_weeks_and_forecast_from_toll_start(
    spark, medium_dir, daily
):
    week_end = pd.to_datetime(daily["trip_date"]).dt.to_period("W").dt.end_time.dt.date
    trimmed = daily.assign(week_ending=week_end)[
        (week_end > week_end.min()) & (week_end < week_end.max())
    ]
    post_toll = trimmed[trimmed["trip_date"] >= date(2025, 1, 5)]
    series = [
        trimmed.assign(series="Actual", weekly_trips=trimmed["trips"]),
        post_toll.assign(
            series="Forecast without toll", weekly_trips=post_toll["predicted"]
        ),
    ]
    expected = (
        pd.concat(series)
        .groupby(["week_ending", "series"], as_index=False)["weekly_trips"]
        .sum()
    )
    assert_same_rows(weekly_actual_vs_forecast(spark, medium_dir, STUDY), expected)


def test_weekly_totals_handle_empty_week_and_partial_toll_week(spark):
    days = pd.date_range("2024-12-23", "2025-01-26").difference(
        pd.date_range("2025-01-06", "2025-01-12")
    )
    daily_df = spark.createDataFrame(
        pd.DataFrame({"trip_date": days.date, "trips": 2, "predicted": 3.0})
    )
    assert values(
        forecast.aggregate_weekly_totals(daily_df).orderBy("week_ending"), "predicted"
    ) == [21, 0, 21]
    for whole_weeks, expected in ((False, [14, 14, 3, 21]), (True, [14, 14, 21])):
        series_df = dashboard.build_actual_vs_forecast(daily_df, STUDY, whole_weeks)
        assert (
            values(series_df.orderBy("series", "week_ending"), "weekly_trips")
            == expected
        )
    assert forecast.aggregate_weekly_totals(
        daily_df.where("trip_date < '2025-01-06'")
    ).isEmpty()


def test_backtest_trains_only_on_days_before_each_cutoff(features):
    rows = as_pandas(features).dropna()
    results = as_pandas(forecast.backtest(features, STUDY))
    assert len(results) == 12
    for result in results.itertuples():
        group_rows = rows[rows["grp"] == result.grp]
        train_rows = group_rows[group_rows["trip_date"] < result.cutoff]
        test_rows = group_rows[
            pd.PeriodIndex(group_rows["trip_date"], freq="Q")
            == pd.Period(result.cutoff, "Q")
        ]
        control_ratio = train_rows["trips"].sum() / train_rows["control_trips"].sum()
        assert (result.days, result.actual) == (
            len(test_rows),
            test_rows["trips"].sum(),
        )
        assert result.baseline == pytest.approx(
            test_rows["control_trips"].sum() * control_ratio
        )
        assert abs(result.model_effect_pct) < 25

    corrupted_df = features.withColumn(
        "y", F.expr("if(trip_date < '2024-04-01', y, 20)")
    )
    merged = results.merge(
        as_pandas(forecast.backtest(corrupted_df, STUDY)), on=["cutoff", "grp"]
    )
    assert (
        np.isclose(merged["predicted_x"], merged["predicted_y"])
        == (merged["cutoff"] <= date(2024, 4, 1))
    ).all()


def test_empty_training_set_keeps_rows_with_null_predictions(features):
    post_training_df = features.where("trip_date >= '2025-01-01'")
    daily_df = forecast.daily_forecast(
        forecast.predict_with_placebo(post_training_df, STUDY), STUDY
    )
    assert values(daily_df, "predicted") == [None] * post_training_df.count()
    assert (
        values(forecast.compute_yearly_effects(daily_df, STUDY), "effect_pct")
        == [None] * 6
    )
    assert set(
        values(dashboard.build_actual_vs_forecast(daily_df, STUDY), "series")
    ) == {"Actual"}
