"""Builders for the dashboard tables, with values mapped to their display names."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cordonlens.config import Study
from cordonlens.functions.dates import is_weekend, week_start
from cordonlens.functions.labels import GROUP_TITLES, NAMED_COMPANIES, map_values
from cordonlens.functions.numeric import round_columns
from cordonlens.functions.windows import share_of_group
from cordonlens.operators.causal import EFFECT_COLUMNS, PLAIN_SPEC, TREND_SPEC
from cordonlens.operators.forecast import aggregate_weekly_totals
from cordonlens.operators.segments import with_segment_name
from cordonlens.operators.summary import (
    filter_by_date_ranges,
    compute_kpis,
    filter_by_companies,
)
from cordonlens.operators.zones import join_zones, build_zone_flags
from cordonlens.runtime import create_literal_df, union_all

# Display names of the outcomes and methods in the effects panel.
OUTCOME_TITLES = {
    "trips": "Trips",
    "avg_cost": "Rider cost per trip",
    "mph": "Traffic speed",
    "pay_hr": "Driver pay per hour",
}
METHOD_TITLES = {
    PLAIN_SPEC: "Difference-in-differences",
    TREND_SPEC: "DiD + pre-existing trend",
}
FORECAST_METHOD = "ML forecast (placebo-adjusted)"

# Headline KPI tiles, keyed by display order: (title, format, default caption).
TILES = {
    1: (
        "Toll paid on rides",
        "usd",
        "All toll charged on valid platform and taxi trips",
    ),
    2: (
        "Faster traffic",
        "pct",
        "Speed of entering trips, relative to the control zones",
    ),
    3: (
        "Driver pay per hour",
        "pct",
        "Pay per hour of entering trips, relative to the control zones",
    ),
    4: (
        "Trips into the zone",
        "pct",
        "Against the no-toll forecast, net of its placebo drift",
    ),
    5: (
        "Driver repositioning upside",
        "usd",
        "Yearly margin at risk from longer waits, middle scenario",
    ),
}


def aggregate_monthly_toll_revenue(summary: DataFrame) -> DataFrame:
    """Aggregate trips, toll revenue and tolled trips per month and named company."""
    monthly_kpis = compute_kpis(
        filter_by_companies(summary, *NAMED_COMPANIES), "month", "company"
    )
    return monthly_kpis.selectExpr(
        "month", "company", "trips", "toll_revenue", "tolled_trips"
    )


def aggregate_weekly_trips_by_group(summary: DataFrame, study: Study) -> DataFrame:
    """Aggregate the focal company's trips per week (starting Monday) and trip group."""
    focal_summary = filter_by_date_ranges(
        filter_by_companies(summary, study.focal_company), study.dashboard_weeks
    )
    weekly_kpis = compute_kpis(
        focal_summary, week_start("trip_date").alias("week"), "trip_group"
    )
    return weekly_kpis.select(
        "week", map_values("trip_group", GROUP_TITLES).alias("trip_group"), "trips"
    )


def build_actual_vs_forecast(
    forecast: DataFrame, study: Study, full_weeks_only: bool = False
) -> DataFrame:
    """Return weekly treated trips in long format: actuals throughout, and the no-toll forecast from the toll start.

    If the toll starts mid-week, that week's forecast is partial. Set `full_weeks_only` to exclude it.
    """
    reference_date = week_start("trip_date") if full_weeks_only else F.col("trip_date")
    masked_forecast = forecast.withColumn(
        "predicted", F.when(reference_date >= study.toll_start, F.col("predicted"))
    )
    series_cols = [
        F.col("actual").alias("Actual"),
        F.col("predicted").alias("Forecast without toll"),
    ]
    return (
        aggregate_weekly_totals(masked_forecast)
        .unpivot("week_ending", series_cols, "series", "weekly_trips")
        .where("weekly_trips > 0")
    )


def build_hourly_demand_profile(
    summary: DataFrame, zone_sets: DataFrame, study: Study
) -> DataFrame:
    """Compute the hourly distribution of the focal company's post-toll trips, by pickup area and day type."""
    focal_summary = filter_by_date_ranges(
        filter_by_companies(summary, study.focal_company), study.zone_periods.after
    )
    area = (
        F.when(F.col("is_tolled"), "Toll zone").otherwise("Rest of city").alias("area")
    )
    day_type = (
        F.when(is_weekend("trip_date"), "Weekend")
        .otherwise("Weekday")
        .alias("day_type")
    )
    hourly_kpis = compute_kpis(
        join_zones(focal_summary, build_zone_flags(zone_sets), how="left"),
        "hour",
        area,
        day_type,
    )
    share = share_of_group("trips", "area", "day_type").alias("share_of_day_pct")
    return hourly_kpis.select("hour", "area", "day_type", "trips", share)


def build_effects_panel(
    kpi_effects: DataFrame,
    adjusted_effects: DataFrame,
    study: Study,
    group: str = "entering",
) -> DataFrame:
    """Combine one treated group's regression estimates with its first-year placebo-adjusted forecast effect.

    Significance is based on the rounded p-value, so the label always agrees with the displayed number.
    """
    significance_label = F.when(
        F.col("p_value") < study.significance, f"Significant (p < {study.significance})"
    )
    regression_effects = round_columns(
        kpi_effects.where(F.col("grp") == group), 2
    ).select(
        map_values("outcome", OUTCOME_TITLES).alias("outcome"),
        map_values("spec", METHOD_TITLES).alias("method"),
        *EFFECT_COLUMNS,
        significance_label.otherwise("Not significant").alias("significant"),
    )
    forecast_effect = adjusted_effects.where(
        (F.col("grp") == group) & (F.col("year") == study.toll_start.year)
    ).select(
        F.lit(OUTCOME_TITLES["trips"]).alias("outcome"),
        F.lit(FORECAST_METHOD).alias("method"),
        F.max("adjusted_effect_pct").alias("effect_pct"),
        F.lit("Point estimate").alias("significant"),
    )
    return union_all([regression_effects, round_columns(forecast_effect, 2)])


def kpi_tiles(
    monthly_revenue: DataFrame,
    effects: DataFrame,
    opportunity_grid: DataFrame,
    notes: Mapping[int, str] | None = None,
) -> DataFrame:
    """Build the five KPI tiles from `aggregate_monthly_toll_revenue`, `build_effects_panel` and the opportunity grid.

    `notes` overrides captions, keyed by tile order. Missing totals default to 0, while missing effects stay null.
    """

    def select_tile_effect(order: int, outcome: str, method: str) -> DataFrame:
        matching_effect = effects.where(
            (F.col("outcome") == OUTCOME_TITLES[outcome]) & (F.col("method") == method)
        )
        return matching_effect.selectExpr(
            f"{order} AS tile_order", "effect_pct AS value"
        )

    tile_values = union_all(
        [
            monthly_revenue.selectExpr("1 AS tile_order", "toll_revenue AS value"),
            select_tile_effect(2, "mph", METHOD_TITLES[PLAIN_SPEC]),
            select_tile_effect(3, "pay_hr", METHOD_TITLES[PLAIN_SPEC]),
            select_tile_effect(4, "trips", FORECAST_METHOD),
            opportunity_grid.selectExpr(
                "5 AS tile_order", "opportunity_usd_mid AS value"
            ),
        ]
    )
    tile_metadata = [
        (order, kpi, unit, (notes or {}).get(order, note))
        for order, (kpi, unit, note) in TILES.items()
    ]
    tiles = (
        create_literal_df(
            monthly_revenue.sparkSession,
            tile_metadata,
            "tile_order int, kpi string, format string, note string",
        )
        .join(
            tile_values.groupBy("tile_order").agg(F.sum("value").alias("value")),
            "tile_order",
            "left",
        )
        .selectExpr(
            "tile_order",
            "kpi",
            "if(format = 'usd', coalesce(value, 0), value) AS value",
            "format",
            "note",
        )
    )
    return round_columns(tiles, 2)


def build_zone_map_layer(
    shapes: DataFrame,
    kpi_changes: DataFrame,
    zone_segments: DataFrame,
    segment_names: DataFrame,
    zone_sets: DataFrame,
) -> DataFrame:
    """Return all zone geometries, enriched with the segment and KPI changes for zones that have both."""
    zone_metrics = join_zones(
        kpi_changes.drop("borough", "zone_name"), zone_segments, "locationid"
    )
    layer = with_segment_name(
        shapes.join(zone_metrics, "locationid", "left"), segment_names
    )
    return join_zones(
        layer, build_zone_flags(zone_sets), "locationid", "left"
    ).selectExpr(
        *shapes.columns,
        *zone_metrics.drop("locationid").columns,
        "coalesce(segment_name, 'Too few trips') AS segment_name",
        "if(is_tolled, 'Toll zone', 'Outside') AS in_toll_zone",
    )
