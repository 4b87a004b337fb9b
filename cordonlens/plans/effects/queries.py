"""Difference-in-differences estimates and their robustness checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cordonlens.functions.dates import month_label
from cordonlens.jobs import causal_study
from cordonlens.operators import causal
from cordonlens.plans.inputs import STUDY, Inputs
from cordonlens.runtime import new_scratch_path, union_all
from cordonlens.sources.schemas import RIDESHARE


def did_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the toll's effect on trip counts against all outside trips, with standard errors clustered by week."""
    effects = causal.estimate_trip_effects(
        Inputs(spark, data_dir).summary(RIDESHARE), STUDY, specs=[causal.PLAIN_SPEC]
    )
    return causal.build_coefficient_table(effects)


def did_robustness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the trip effects are robust to adding a linear trend for each treated group."""
    return causal.build_robustness_table(
        causal.estimate_trip_effects(Inputs(spark, data_dir).summary(RIDESHARE), STUDY)
    )


def did_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects on trips, rider cost, speed and driver pay against the uptown control group."""
    return causal.estimate_kpi_effects(
        Inputs(spark, data_dir).summary_with_control(RIDESHARE), STUDY
    )


def did_base_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the toll's effect on the platform's base fare, excluding pass-through fees."""
    summary = Inputs(spark, data_dir).summary_with_control(RIDESHARE)
    return causal.estimate_kpi_effects(summary, STUDY, outcomes=["avg_base_fare"]).drop(
        "outcome"
    )


def did_spec_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the unadjusted and trend-adjusted estimates of each KPI effect."""
    return causal.compare_specs(did_kpis(spark, data_dir))


def event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly event study effects for treated trips relative to outside trips."""
    return causal.event_study(Inputs(spark, data_dir).summary(RIDESHARE), STUDY)


def did_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects by company to check for rider substitution between platforms and taxis."""
    return causal.estimate_effects_by_company(
        Inputs(spark, data_dir).summary_with_control(), STUDY
    )


def did_by_time_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the toll's effects on trips and speed by time of day."""
    return causal.estimate_effects_by_time_block(
        Inputs(spark, data_dir).summary_with_control(RIDESHARE), STUDY
    )


def did_placebo_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trip effects for placebo start dates using pre-toll data."""
    return causal.estimate_placebo_effects(
        Inputs(spark, data_dir).summary(RIDESHARE), STUDY
    )


def did_zone_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects using the zone-day panel, with zone and date fixed effects."""
    inputs = Inputs(spark, data_dir)
    return causal.estimate_zone_panel_effects(
        inputs.summary(RIDESHARE), inputs.zones.sets, STUDY
    )


def did_trip_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect on trip-level speed, with route, date and hour fixed effects."""
    return causal.estimate_route_speed_effects(Inputs(spark, data_dir).trips(), STUDY)


def run_causal_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the causal study and union the estimates from its four main reports."""
    summary_dir = Inputs(spark, data_dir).store_summary()
    reports = causal_study.run(
        spark, summary_dir, data_dir, new_scratch_path(spark, "results"), STUDY
    )
    terms = {
        "did_trips": F.substring_index("term", "_", 1),
        "event_study": month_label("month"),
        "did_robustness": F.col("grp"),
        "did_kpis": F.col("grp"),
    }
    ci_renames = {
        "ci_low_pct": "ci_low",
        "ci_high_pct": "ci_high",
        "low": "ci_low",
        "high": "ci_high",
    }
    estimates = union_all(
        reports[name]
        .withColumnsRenamed(ci_renames)
        .withColumns({"report": F.lit(name), "term": term})
        for name, term in terms.items()
    )
    labelled = estimates.fillna({"outcome": "trips", "spec": causal.PLAIN_SPEC})
    return labelled.select("report", "outcome", "spec", "term", *causal.EFFECT_COLUMNS)
