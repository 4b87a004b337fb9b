"""Counterfactual no-toll forecast: train on pre-toll daily demand and compare later actuals with the predictions.

Tree models cannot extrapolate a trend beyond the training period, so the forecast drifts. The placebo test and the
backtest measure that drift on pre-toll dates, and should always be reviewed alongside the estimated effect.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cordonlens.config import Study
from cordonlens.functions.dates import (
    calendar_parts,
    date_spine,
    days_since,
    week_end,
    within,
)
from cordonlens.functions.holidays import holiday_flags
from cordonlens.functions.labels import TREATED_GROUPS, ordinal_encode
from cordonlens.functions.numeric import percent_change, round_half_even
from cordonlens.models.boosting import fit_forest_cached
from cordonlens.models.forest import Forest
from cordonlens.operators.panels import (
    ControlGroup,
    with_control_values,
    build_daily_panel,
)
from cordonlens.operators.summary import filter_by_companies
from cordonlens.runtime import run_concurrently, materialize, union_all

FEATURES = (
    "grp_code",
    "dow",
    "month",
    "doy",
    "week",
    "is_holiday",
    "near_holiday",
    "holiday_season",
    "t",
    "log_control",
)


def build_daily_features(summary: DataFrame, study: Study) -> DataFrame:
    """Build one row per date and treated group with the `FEATURES` and the label `y` (log trip count).

    The uptown control's trip count captures daily demand shocks; it is null on dates with no control trips.
    """
    panel = build_daily_panel(
        filter_by_companies(summary, study.focal_company), ControlGroup.UPTOWN
    )
    return with_control_values(
        panel.select("trip_date", "grp", "trips"), "trips"
    ).withColumns(
        {
            "grp_code": ordinal_encode("grp", TREATED_GROUPS),
            **calendar_parts("trip_date"),
            **holiday_flags("trip_date"),
            "t": days_since("trip_date", study.history.first),
            "log_control": F.log("control_trips"),
            "y": F.log("trips"),
        }
    )


def fit_before(features: DataFrame, study: Study, cutoff: date) -> Forest | None:
    """Fit a model on dates before `cutoff`. Return None if there is no training data."""
    return fit_forest_cached(
        features.where(F.col("trip_date") < cutoff), FEATURES, "y", study.forecast_model
    )


def predicted_trips(model: Forest | None) -> Column:
    """Return a column of predicted trip counts for `build_daily_features` rows; null if there is no model."""
    return F.exp(model.prediction() if model else F.lit(None))


def predict_trips(
    features: DataFrame, study: Study, cutoffs: Sequence[date]
) -> DataFrame:
    """Return the feature rows once per `cutoff`, with `predicted` trips from a model trained only on earlier dates.

    The models are fitted concurrently. A cutoff with no training data has no model and yields null predictions.
    """
    features, cutoffs = materialize(features), sorted(set(cutoffs))
    models = run_concurrently(
        features.sparkSession,
        [partial(fit_before, features, study, cutoff) for cutoff in cutoffs],
    )
    return union_all(
        features.withColumns(
            {
                "cutoff": F.lit(cutoff),
                "is_training": F.col("trip_date") < cutoff,
                "predicted": predicted_trips(model),
            }
        )
        for cutoff, model in zip(cutoffs, models, strict=True)
    )


def predict_with_placebo(features: DataFrame, study: Study) -> DataFrame:
    """Run `predict_trips` for both the main model and the placebo model."""
    return predict_trips(
        features, study, [study.forecast_placebo.first, study.forecast_cutoff]
    )


def daily_forecast(predictions: DataFrame, study: Study) -> DataFrame:
    """Select the main model's rows from the output of `predict_trips`."""
    main_predictions = predictions.where(F.col("cutoff") == study.forecast_cutoff)
    return main_predictions.selectExpr(
        "trip_date", "grp", "trips", "is_training", "predicted"
    )


def build_placebo_report(predictions: DataFrame, study: Study) -> DataFrame:
    """Evaluate the placebo model per group on held-out pre-toll dates. The effect should be near 0."""
    placebo_window = study.forecast_placebo
    return (
        predictions.where(
            (F.col("cutoff") == placebo_window.first)
            & within("trip_date", placebo_window)
        )
        .groupBy("grp")
        .agg(
            F.expr("count(*) AS days"),
            F.expr("sum(trips) AS actual"),
            F.expr("sum(predicted) AS predicted"),
            percent_change(F.sum("trips"), F.sum("predicted")).alias(
                "placebo_effect_pct"
            ),
            F.expr("100 * avg(abs(trips - predicted) / trips) AS mape_daily_pct"),
        )
    )


def compute_yearly_effects(forecast: DataFrame, study: Study) -> DataFrame:
    """Compare actual and predicted post-toll trips from `daily_forecast`, per year and group."""
    return (
        forecast.where(F.col("trip_date") >= study.toll_start)
        .groupBy(F.year("trip_date").alias("year"), "grp")
        .agg(
            F.expr("size(collect_set(month(trip_date))) AS months"),
            F.expr("sum(trips) / 1e6 AS actual_m"),
            F.expr("sum(predicted) / 1e6 AS no_toll_m"),
        )
        .withColumn("effect_pct", percent_change("actual_m", "no_toll_m"))
        .withColumn(
            "trips_lost_k_per_month", F.expr("1000 * (no_toll_m - actual_m) / months")
        )
    )


def adjust_for_placebo(effects: DataFrame, placebo_report: DataFrame) -> DataFrame:
    """Subtract the placebo drift from the `compute_yearly_effects` results, in percentage points.

    Both effects are rounded first, so the difference agrees with the reported values.
    """
    return effects.join(placebo_report, "grp", "left").select(
        "year",
        "grp",
        round_half_even("effect_pct", 1).alias("effect_pct"),
        round_half_even("placebo_effect_pct", 1).alias("placebo_effect_pct"),
        (
            round_half_even("effect_pct", 1) - round_half_even("placebo_effect_pct", 1)
        ).alias("adjusted_effect_pct"),
    )


def estimate_adjusted_effects(features: DataFrame, study: Study) -> DataFrame:
    """Fit the main and placebo models and return the placebo-adjusted yearly effects."""
    predictions = predict_with_placebo(features, study)
    effects = compute_yearly_effects(daily_forecast(predictions, study), study)
    return adjust_for_placebo(effects, build_placebo_report(predictions, study))


def aggregate_weekly_totals(forecast: DataFrame) -> DataFrame:
    """Sum actual and predicted trips across all groups per week.

    The first and last weeks are excluded because they may be partial. Weeks with no rows are zero-filled.
    """
    with_week_ending = forecast.withColumn("week_ending", week_end("trip_date"))
    totals = with_week_ending.groupBy("week_ending").agg(
        F.sum("trips").alias("actual"), F.sum("predicted").alias("predicted")
    )
    return (
        date_spine(with_week_ending, "week_ending", step_days=7, trim=1)
        .join(totals, "week_ending", "left")
        .selectExpr(
            "week_ending",
            "coalesce(actual, 0) AS actual",
            "if(actual IS NULL, 0, predicted) AS predicted",
        )
    )


def backtest(features: DataFrame, study: Study) -> DataFrame:
    """Run a placebo test for each quarter of the baseline year and compare the model with a naive forecast.

    The naive forecast holds the treated-to-control trip ratio at its training-period value.
    """
    test_filter = "FILTER (WHERE NOT is_training)"
    train_filter = "FILTER (WHERE is_training)"
    return (
        predict_trips(features, study, study.baseline_year.months[::3])
        .where("control_trips IS NOT NULL AND trip_date < add_months(cutoff, 3)")
        .groupBy("cutoff", "grp")
        .agg(
            F.expr(f"count(*) {test_filter} AS days"),
            F.expr(f"sum(trips) {test_filter} AS actual"),
            F.expr(f"sum(predicted) {test_filter} AS predicted"),
            F.expr(
                f"sum(control_trips) {test_filter} * (sum(trips) {train_filter} / sum(control_trips) {train_filter}) AS baseline"
            ),
        )
        .where("days > 0")
        .withColumn("model_effect_pct", percent_change("actual", "predicted"))
        .withColumn("baseline_effect_pct", percent_change("actual", "baseline"))
    )
