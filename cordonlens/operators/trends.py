"""Weekly time series for checking pre-toll parallel trends between treated and control trips."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cordonlens.config import Study
from cordonlens.functions.dates import week_start, within
from cordonlens.functions.labels import TREATED_GROUPS
from cordonlens.functions.numeric import percent_of
from cordonlens.functions.windows import centered_mean, index_to_baseline, value_of_peer
from cordonlens.operators.panels import ControlGroup, is_treated, sum_trips_where
from cordonlens.operators.summary import filter_by_date_ranges, filter_by_companies


def _aggregate_weekly(
    summary: DataFrame, study: Study, aggs: Mapping[str, Column]
) -> DataFrame:
    """Aggregate to one wide row per week. Unpivoting then gives every series a row per week, as smoothing requires."""
    focal_df = filter_by_date_ranges(
        filter_by_companies(summary, study.focal_company), study.trend_weeks
    )
    return focal_df.groupBy(week_start("trip_date").alias("week")).agg(
        *(c.alias(name) for name, c in aggs.items())
    )


def compute_parallel_trends(summary: DataFrame, study: Study) -> DataFrame:
    """Index each group's weekly trips to the baseline year, and compare treated groups with the outside group."""
    group_aggs = {
        group: sum_trips_where(f"trip_group = '{group}'")
        for group in (*TREATED_GROUPS, "outside")
    }
    outside_index = value_of_peer("trips_index", "week", ~is_treated())
    return (
        _aggregate_weekly(summary.where("trip_group != 'boundary'"), study, group_aggs)
        .unpivot("week", list(group_aggs), "trip_group", "trips")
        .withColumn(
            "trips_index",
            index_to_baseline(
                "trips", "trip_group", within("week", study.baseline_year)
            ),
        )
        .withColumn(
            "ratio_to_outside",
            F.when(is_treated(), percent_of("trips_index", outside_index)),
        )
        .withColumn(
            "smoothed_ratio", centered_mean("ratio_to_outside", "trip_group", "week")
        )
    )


def compare_controls(summary: DataFrame, study: Study) -> DataFrame:
    """Index each candidate's weekly treated-to-control trip ratio to the baseline year. A flatter series is better."""
    control_aggs = {
        control.name.lower(): sum_trips_where(control.value) for control in ControlGroup
    }
    treated_trips = F.sum(F.when(is_treated(), F.col("trips")))
    return (
        _aggregate_weekly(summary, study, {"zone_trips": treated_trips, **control_aggs})
        .unpivot(["week", "zone_trips"], list(control_aggs), "control", "control_trips")
        .withColumn("ratio", F.try_divide("zone_trips", "control_trips"))
        .withColumn(
            "ratio_index",
            index_to_baseline("ratio", "control", within("week", study.baseline_year)),
        )
        .withColumn("smoothed_index", centered_mean("ratio_index", "control", "week"))
        .selectExpr(
            "week",
            "control",
            "zone_trips",
            "control_trips",
            "ratio_index",
            "smoothed_index",
        )
    )
