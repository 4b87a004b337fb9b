"""Difference-in-differences estimates of the toll's causal effects.

Outcomes are log-transformed, so effects are reported as percentages. Date fixed effects control for shocks common to
all groups, such as weather and holidays. Estimates that the data cannot identify are null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cordonlens.config import DateRange, Study
from cordonlens.functions.labels import (
    NAMED_COMPANIES,
    TIME_BLOCK_TITLES,
    TREATED_GROUPS,
    ordinal_encode,
    map_values,
    time_block,
)
from cordonlens.functions.numeric import log_points_to_percent
from cordonlens.models.least_squares import Design, Terms, fit_least_squares
from cordonlens.operators.panels import ControlGroup, build_daily_panel
from cordonlens.operators.summary import (
    filter_by_date_ranges,
    compute_kpis,
    filter_by_companies,
)
from cordonlens.operators.zones import join_zones, build_zone_flags
from cordonlens.runtime import materialize

PLAIN_SPEC = "plain"
TREND_SPEC = "with trends"
KPI_OUTCOMES = ("trips", "avg_cost", "mph", "pay_hr")
EFFECT_COLUMNS = ("effect_pct", "ci_low", "ci_high", "p_value")

_NUM_TREATED_GROUPS = len(TREATED_GROUPS)
_GROUP_WEEKDAY_TERMS = Terms(
    7 * _NUM_TREATED_GROUPS, "7 * grp_code + weekday(trip_date)"
)


def _filter_focal_company(
    summary: DataFrame, study: Study, window: DateRange
) -> DataFrame:
    return filter_by_date_ranges(
        filter_by_companies(summary, study.focal_company), window
    )


def _post_toll_condition(study: Study) -> str:
    return f"trip_date >= DATE '{study.toll_start}'"


def _date_fixed_effects(window: DateRange) -> Terms:
    return Terms(window.days, f"datediff(trip_date, DATE '{window.first}')")


def _unpivot_log_outcomes(panel: DataFrame, outcomes: Sequence[str]) -> DataFrame:
    """Unpivot to one row per panel cell and outcome. `y` is the log of the outcome, or null if it is not positive."""
    stack_args = ", ".join(f"'{name}', ln({name})" for name in outcomes)
    return panel.selectExpr(
        "*", f"stack({len(outcomes)}, {stack_args}) AS (outcome, y)"
    )


def _with_percent_effects(estimates: DataFrame, study: Study) -> DataFrame:
    margin = F.col("se") * study.interval_z
    coef = F.col("coef")
    log_effects = {
        "effect_pct": coef,
        "ci_low": coef - margin,
        "ci_high": coef + margin,
    }
    return estimates.withColumns(
        {name: log_points_to_percent(value) for name, value in log_effects.items()}
    )


def _with_group_names(estimates: DataFrame) -> DataFrame:
    return estimates.withColumn(
        "grp", map_values("term", dict(enumerate(TREATED_GROUPS)))
    )


def estimate_group_effects(
    panel: DataFrame,
    study: Study,
    outcomes: Sequence[str] = ("trips",),
    specs: Sequence[str] = (PLAIN_SPEC,),
    by: Mapping[str, Sequence] | None = None,
    treated_when: str | None = None,
) -> DataFrame:
    """Estimate the toll's effect on each treated group in a daily panel, per outcome, specification and `by` value.

    The model includes group-specific weekday effects, plus group-specific linear trends under `TREND_SPEC`. Standard
    errors are clustered by week. `treated_when` is a SQL predicate that selects the post-treatment dates, by default
    those on or after the toll start date.
    """
    by = by or {}
    panel = materialize(panel.selectExpr(*by, "trip_date", "grp", *outcomes))
    observations = _unpivot_log_outcomes(panel, outcomes).withColumns(
        {
            "spec": F.explode(F.lit(list(specs))),
            "grp_code": ordinal_encode("grp", TREATED_GROUPS),
        }
    )
    years_sql = f"datediff(trip_date, DATE '{study.effect_window.first}') / 365"
    trends = (
        [
            Terms(
                _NUM_TREATED_GROUPS,
                "grp_code",
                f"if(spec = '{TREND_SPEC}', {years_sql}, 0)",
            )
        ]
        if TREND_SPEC in specs
        else []
    )
    design = Design(
        outcome="y",
        effects=Terms(
            _NUM_TREATED_GROUPS, "grp_code", treated_when or _post_toll_condition(study)
        ),
        controls=[_GROUP_WEEKDAY_TERMS, *trends],
        absorb="trip_date",
        cluster="trunc(trip_date, 'week')",
    )
    estimates = fit_least_squares(
        observations, design, {**by, "outcome": outcomes, "spec": specs}
    )
    return _with_group_names(_with_percent_effects(estimates, study))


def estimate_trip_effects(
    summary: DataFrame, study: Study, specs: Sequence[str] = (PLAIN_SPEC, TREND_SPEC)
) -> DataFrame:
    """Estimate effects on the focal company's trip counts, using all of its outside trips as the control."""
    panel = build_daily_panel(
        _filter_focal_company(summary, study, study.effect_window),
        ControlGroup.ALL_OUTSIDE,
    )
    return estimate_group_effects(panel, study, specs=specs)


def build_coefficient_table(effects: DataFrame) -> DataFrame:
    """Format the `PLAIN_SPEC` rows from `estimate_trip_effects` as a regression table."""
    return effects.where(F.col("spec") == PLAIN_SPEC).selectExpr(
        "concat(grp, '_post') AS term",
        "coef",
        "se",
        "p_value",
        "effect_pct",
        "ci_low AS ci_low_pct",
        "ci_high AS ci_high_pct",
    )


def build_robustness_table(effects: DataFrame) -> DataFrame:
    """Format the `estimate_trip_effects` results with and without group trends.

    An effect that disappears once trends are included reflects a pre-existing trend rather than the toll.
    """
    spec_label = map_values(
        "spec", {PLAIN_SPEC: "plain DiD", TREND_SPEC: "with group trends"}
    )
    return effects.withColumn("spec", spec_label).selectExpr(
        "spec", "grp", *EFFECT_COLUMNS
    )


def estimate_kpi_effects(
    summary: DataFrame, study: Study, outcomes: Sequence[str] = KPI_OUTCOMES
) -> DataFrame:
    """Estimate effects on the focal company's KPIs against the uptown control, with and without trends."""
    panel = build_daily_panel(
        _filter_focal_company(summary, study, study.effect_window), ControlGroup.UPTOWN
    )
    effects = estimate_group_effects(panel, study, outcomes, (PLAIN_SPEC, TREND_SPEC))
    return effects.selectExpr("outcome", "spec", "grp", *EFFECT_COLUMNS)


def compare_specs(effects: DataFrame) -> DataFrame:
    """Pivot the `estimate_kpi_effects` results into effect and p-value columns for each specification."""
    agg_exprs = (
        F.expr(f"max({source_col}) FILTER (WHERE spec = '{spec}') AS {prefix}_{suffix}")
        for prefix, source_col in (("effect", "effect_pct"), ("p", "p_value"))
        for suffix, spec in (("plain", PLAIN_SPEC), ("trends", TREND_SPEC))
    )
    return effects.groupBy("outcome", "grp").agg(*agg_exprs)


def estimate_effects_by_company(summary: DataFrame, study: Study) -> DataFrame:
    """Estimate effects on trips, cost and speed for each company, using its own uptown trips as the control."""
    panel = build_daily_panel(
        filter_by_date_ranges(summary, study.effect_window),
        ControlGroup.UPTOWN,
        "company",
    )
    effects = estimate_group_effects(
        panel, study, ("trips", "avg_cost", "mph"), by={"company": NAMED_COMPANIES}
    )
    return effects.selectExpr("company", "outcome", "grp", "cells", *EFFECT_COLUMNS)


def estimate_effects_by_time_block(summary: DataFrame, study: Study) -> DataFrame:
    """Estimate effects on trips and speed per time block, using uptown trips in the same block as the control."""
    with_time_block = _filter_focal_company(
        summary, study, study.effect_window
    ).withColumn("time_block", time_block("hour"))
    panel = build_daily_panel(with_time_block, ControlGroup.UPTOWN, "time_block")
    effects = estimate_group_effects(
        panel, study, ("trips", "mph"), by={"time_block": list(TIME_BLOCK_TITLES)}
    )
    return effects.selectExpr("time_block", "outcome", "grp", "cells", *EFFECT_COLUMNS)


def estimate_placebo_effects(summary: DataFrame, study: Study) -> DataFrame:
    """Estimate trip effects for monthly placebo start dates before the actual toll start."""
    placebo_starts = study.false_starts.months
    panel = build_daily_panel(
        _filter_focal_company(summary, study, study.false_start_window),
        ControlGroup.ALL_OUTSIDE,
    )
    placebo_panel = panel.withColumn("false_start", F.explode(F.lit(placebo_starts)))
    effects = estimate_group_effects(
        placebo_panel,
        study,
        by={"false_start": placebo_starts},
        treated_when="trip_date >= false_start",
    )
    return effects.selectExpr("false_start", "grp", *EFFECT_COLUMNS)


def event_study(summary: DataFrame, study: Study) -> DataFrame:
    """Estimate the gap between treated and outside trips in each month with trips, relative to the base month."""
    months = study.event_window.months
    first_month_sql = f"DATE '{months[0]}'"
    base_month_sql = f"trunc(DATE '{study.event_base_month}', 'month')"
    panel = build_daily_panel(
        _filter_focal_company(summary, study, study.event_window),
        ControlGroup.ALL_OUTSIDE,
    )
    observations = materialize(
        panel.withColumn("grp_code", ordinal_encode("grp", TREATED_GROUPS)).selectExpr(
            "trip_date",
            "trips",
            "grp_code",
            "trunc(trip_date, 'month') AS month",
            f"12 * (year(trip_date) - year({first_month_sql})) + month(trip_date) - month({first_month_sql}) AS term",
        )
    )
    design = Design(
        outcome="ln(trips)",
        effects=Terms(
            len(months), "term", f"grp_code IS NOT NULL AND month != {base_month_sql}"
        ),
        controls=[_GROUP_WEEKDAY_TERMS],
        absorb="trip_date",
        cluster="trunc(trip_date, 'week')",
    )
    observed_months = (
        observations.where(f"month != {base_month_sql}")
        .select("term", "month")
        .distinct()
    )
    effects = observed_months.join(
        _with_percent_effects(fit_least_squares(observations, design), study), "term"
    )
    return effects.selectExpr("month", "effect_pct", "ci_low AS low", "ci_high AS high")


def estimate_zone_panel_effects(
    summary: DataFrame, zone_sets: DataFrame, study: Study
) -> DataFrame:
    """Estimate effects on tolled pickup zones, using all other non-boundary zones as the control.

    Zone fixed effects are absorbed, so any number of zones is supported. Date fixed effects are explicit regressors,
    bounded in number by the window. Standard errors are clustered by zone.
    """
    window = study.effect_window
    daily_zone_kpis = compute_kpis(
        _filter_focal_company(summary, study, window), "pu_zone", "trip_date"
    )
    panel = materialize(
        join_zones(daily_zone_kpis, build_zone_flags(zone_sets), how="left")
        .where("is_boundary IS NOT TRUE")
        .selectExpr(
            "pu_zone",
            "trip_date",
            f"is_tolled IS TRUE AND {_post_toll_condition(study)} AS treated",
            *KPI_OUTCOMES,
        )
    )
    design = Design(
        outcome="y",
        effects=Terms(1, "0", "treated"),
        controls=[_date_fixed_effects(window)],
        absorb="pu_zone",
        cluster="pu_zone",
        small_sample=False,
        wide=True,
    )
    estimates = fit_least_squares(
        _unpivot_log_outcomes(panel, KPI_OUTCOMES), design, {"outcome": KPI_OUTCOMES}
    )
    return _with_percent_effects(estimates, study).selectExpr(
        "outcome", "cells", "coef", "se", "effect_pct"
    )


def estimate_route_speed_effects(trips: DataFrame, study: Study) -> DataFrame:
    """Estimate speed effects from cleaned trip-level data, with route, date and hour fixed effects.

    Route fixed effects rule out a change in route mix as the explanation. Trips with the same route, date and hour
    have identical regressors, so they are aggregated into one weighted row.
    """
    eligible_trips = filter_by_date_ranges(trips, study.effect_window).where(
        "trip_group != 'boundary'"
    )
    observations = materialize(
        eligible_trips.withColumn("term", ordinal_encode("trip_group", TREATED_GROUPS))
        .groupBy("pu_zone", "do_zone", "term", "trip_date", "hour")
        .agg(
            F.expr("count(*) AS trips"),
            F.expr("avg(ln(miles) - ln(trip_seconds)) AS y"),
        )
    )
    design = Design(
        outcome="y",
        effects=Terms(_NUM_TREATED_GROUPS, "term", _post_toll_condition(study)),
        controls=[_date_fixed_effects(study.effect_window), Terms(24, "hour")],
        absorb="struct(pu_zone, do_zone)",
        weight="trips",
        wide=True,
    )
    treated_counts = (
        observations.where(_post_toll_condition(study))
        .groupBy("term")
        .agg(F.sum("trips").alias("trips"))
    )
    effects = _with_group_names(
        _with_percent_effects(fit_least_squares(observations, design), study)
    ).join(treated_counts, "term", "left")
    return effects.selectExpr(
        "grp", "coalesce(trips, 0) AS treated_trips", "coef", "effect_pct"
    )
