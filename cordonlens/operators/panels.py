"""Daily panels of the treated trip groups and a control. Each has a few rows per day, regardless of trip volume."""

from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cordonlens.functions.dates import calendar_parts, date_spine
from cordonlens.functions.holidays import holiday_flags
from cordonlens.functions.labels import CONTROL_GROUP, TREATED_GROUPS
from cordonlens.functions.windows import value_of_peer
from cordonlens.operators.summary import compute_kpis
from cordonlens.runtime import materialize

PANEL_KPIS = ("trips", "avg_cost", "avg_base_fare", "mph", "pay_hr")


class ControlGroup(Enum):
    """Control groups of untolled trips. Each value is the SQL predicate that selects the group.

    `UPTOWN` requires a summary processed by `zones.with_control_flag`.
    """

    ALL_OUTSIDE = "trip_group = 'outside'"
    UPTOWN = "in_control"


def is_treated() -> Column:
    return F.col("trip_group").isin(*TREATED_GROUPS)


def sum_trips_where(condition: str) -> Column:
    """Sum trips over the rows matching `condition`; null if no rows match."""
    return F.expr(f"sum(trips) FILTER (WHERE {condition})")


def select_cohort(summary: DataFrame, control: ControlGroup) -> DataFrame:
    """Filter to treated and control trips, setting `grp` to the trip group if treated and "control" otherwise."""
    group_label = F.when(is_treated(), F.col("trip_group")).when(
        F.expr(control.value), CONTROL_GROUP
    )
    return summary.withColumn("grp", group_label).where("grp IS NOT NULL")


def build_daily_panel(summary: DataFrame, control: ControlGroup, *by: str) -> DataFrame:
    """Compute the `PANEL_KPIS` per date, group and `by` columns. Combinations with no trips are omitted."""
    group_keys = (*by, "trip_date", "grp")
    return compute_kpis(select_cohort(summary, control), *group_keys).selectExpr(
        *group_keys, *PANEL_KPIS
    )


def with_control_values(panel: DataFrame, *columns: str) -> DataFrame:
    """Return the panel's treated rows with same-day control values added as `control_<column>` (null if missing)."""
    is_control = F.col("grp") == CONTROL_GROUP
    control_cols = {
        f"control_{name}": value_of_peer(name, "trip_date", is_control)
        for name in columns
    }
    return panel.withColumns(control_cols).where(~is_control)


def compute_control_ratios(panel: DataFrame) -> DataFrame:
    """Return each treated group's daily trips and speed, with the control values and treated-to-control ratios."""
    with_controls = with_control_values(
        panel.selectExpr("trip_date", "grp", "trips", "mph"), "trips", "mph"
    )
    return with_controls.withColumns(
        {
            f"{kpi}_ratio": F.try_divide(kpi, f"control_{kpi}")
            for kpi in ("trips", "mph")
        }
    )


def pivot_daily_trips(summary: DataFrame) -> DataFrame:
    """Pivot daily trip counts into one column per treated group and candidate control; null if there are no trips."""
    conditions = {group: f"trip_group = '{group}'" for group in TREATED_GROUPS}
    conditions |= {
        "outside": ControlGroup.ALL_OUTSIDE.value,
        "control": ControlGroup.UPTOWN.value,
    }
    agg_exprs = (
        sum_trips_where(condition).alias(f"{name}_trips")
        for name, condition in conditions.items()
    )
    return (
        summary.where("trip_group != 'boundary'").groupBy("trip_date").agg(*agg_exprs)
    )


def build_daily_calendar(summary: DataFrame) -> DataFrame:
    """Build a date spine from the first trip date to the last, with trip counts, date parts and holiday flags."""
    daily_counts = materialize(
        compute_kpis(summary, "trip_date").select("trip_date", "trips")
    )
    calendar = (
        date_spine(daily_counts, "trip_date")
        .join(daily_counts, "trip_date", "left")
        .fillna(0)
    )
    return calendar.withColumns(
        calendar_parts("trip_date") | holiday_flags("trip_date")
    )
