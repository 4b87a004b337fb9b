"""Schema, sort order and decimal precision of every CSV report that the jobs write."""

from cordonlens.functions.numeric import round_half_away_from_zero
from cordonlens.sources import schemas
from cordonlens.sources.csv_files import CsvReport

_EFFECT_SCHEMA = "effect_pct double, ci_low double, ci_high double, p_value double"
_KPI_CHANGES_SCHEMA = "trips_pct double, cost_pct double, speed_pct double, pay_hr_pct double, wait_change_min double"
_SEGMENT_TIME_SCHEMA = "segment_id bigint, segment_name string, time_block string"
_ECONOMICS_SCHEMA = (
    "trips_change_pct double, wait_2025_min double, wait_change_min double, margin_per_trip double, "
    "driver_pay_per_hr double"
)

ZONE_SETS = CsvReport(
    "zone_sets", schemas.ZONE_SETS_SCHEMA, order=("set_name", "locationid")
)

# Summary audits and the headline comparison, rounded for presentation.
SUMMARY_MONTHS = CsvReport(
    "audit_summary_months",
    "month string, rideshare_m double, yellow_m double, toll_m double",
    order=("month",),
    decimals=2,
    rounding=round_half_away_from_zero,
)
MONTH_AUDIT = CsvReport(
    "audit_one_month",
    "company string, trip_group string, trips bigint, toll double, avg_cost double, mph double",
    order=("company", "-trips", "trip_group"),
    decimals={"toll": 0, "avg_cost": 2, "mph": 1},
    rounding=round_half_away_from_zero,
)
HEADLINE = CsvReport(
    "before_after_kpis",
    f"company string, trip_group string, {_KPI_CHANGES_SCHEMA}",
    order=("company", "trip_group"),
    decimals={
        "trips_pct": 1,
        "cost_pct": 1,
        "speed_pct": 1,
        "pay_hr_pct": 1,
        "wait_change_min": 2,
    },
    rounding=round_half_away_from_zero,
)

# Causal study reports.
BEFORE_AFTER = CsvReport(
    "before_after_kpis",
    f"company string, trip_group string, {_KPI_CHANGES_SCHEMA}",
    order=("company", "trip_group"),
)
PARALLEL_TRENDS = CsvReport(
    "parallel_trends",
    "week date, trip_group string, trips bigint, trips_index double, ratio_to_outside double, smoothed_ratio double",
    order=("trip_group", "week"),
)
COMPARE_CONTROLS = CsvReport(
    "compare_controls",
    "week date, control string, zone_trips bigint, control_trips bigint, ratio_index double, smoothed_index double",
    order=("control", "week"),
)
DID_TRIPS = CsvReport(
    "did_trips",
    "term string, coef double, se double, p_value double, effect_pct double, ci_low_pct double, ci_high_pct double",
    order=("term",),
    decimals=3,
)
DID_ROBUSTNESS = CsvReport(
    "did_robustness",
    f"spec string, grp string, {_EFFECT_SCHEMA}",
    order=("spec", "grp"),
    decimals=2,
)
DID_KPIS = CsvReport(
    "did_kpis",
    f"outcome string, spec string, grp string, {_EFFECT_SCHEMA}",
    order=("outcome", "spec", "grp"),
    decimals=2,
)
DID_BASE_FARE = CsvReport(
    "did_base_fare",
    f"spec string, grp string, {_EFFECT_SCHEMA}",
    order=("spec", "grp"),
    decimals=2,
)
EVENT_STUDY = CsvReport(
    "event_study",
    "month date, effect_pct double, low double, high double",
    order=("month",),
)

# Forecast study reports.
DAILY_FORECAST = CsvReport(
    "daily_forecast",
    "trip_date date, grp string, trips bigint, is_training boolean, predicted double",
    order=("trip_date", "grp"),
)
WEEKLY_FORECAST = CsvReport(
    "weekly_forecast",
    "week_ending date, actual bigint, predicted double",
    order=("week_ending",),
)
FORECAST_PLACEBO = CsvReport(
    "forecast_placebo",
    "grp string, days bigint, actual bigint, predicted double, placebo_effect_pct double, mape_daily_pct double",
    order=("grp",),
    decimals=1,
)
FORECAST_EFFECTS = CsvReport(
    "forecast_effects",
    "year int, grp string, months int, actual_m double, no_toll_m double, effect_pct double, "
    "trips_lost_k_per_month double",
    order=("year", "grp"),
    decimals=1,
)

# Zone clustering, demand and positioning reports.
ZONE_CLUSTERS = CsvReport(
    "zone_clusters",
    f"locationid bigint, trips_2024 bigint, {_KPI_CHANGES_SCHEMA}, toll_exposure_pct double, borough string, zone_name string, "
    "area string, cluster int",
    order=("locationid",),
    decimals=3,
)
CLUSTER_AREAS = CsvReport(
    "cluster_areas", "cluster int, area string, zones bigint", order=("cluster", "area")
)
CLUSTER_BUSIEST_ZONES = CsvReport(
    "cluster_busiest_zones",
    "cluster int, zones int, trips_2024 bigint, zone_names string",
    order=("cluster",),
)
DEMAND_FIT = CsvReport(
    "demand_fit",
    "subset string, zone_hours bigint, sse double, sst double, r_squared double",
    order=("subset",),
)
DEMAND_IMPORTANCE = CsvReport(
    "demand_importance",
    "feature string, rows_explained bigint, mean_abs_shap double, rank_no int",
    order=("rank_no",),
    decimals=3,
)
DEMAND_HOUR_CURVE = CsvReport(
    "demand_hour_curve",
    "toll_zone int, hour_of_day int, zone_hours bigint, mean_y double, mean_shap double",
    order=("toll_zone", "hour_of_day"),
)
POSITIONING_OPPORTUNITY = CsvReport(
    "positioning_opportunity",
    f"rank_no int, {_SEGMENT_TIME_SCHEMA}, trips_2025_k double, {_ECONOMICS_SCHEMA}, at_risk_k_low double, margin_m_low double, "
    "at_risk_k_mid double, margin_m_mid double, at_risk_k_high double, margin_m_high double",
    order=("rank_no",),
    decimals=2,
)

# Dashboard exports.
MONTHLY_TOLL_REVENUE = CsvReport(
    "monthly_toll_revenue",
    "month date, company string, trips bigint, toll_revenue double, tolled_trips bigint",
    order=("month", "company"),
)
WEEKLY_TRIPS = CsvReport(
    "weekly_trips_by_group",
    "week date, trip_group string, trips bigint",
    order=("week", "trip_group"),
)
ACTUAL_VS_FORECAST = CsvReport(
    "weekly_actual_vs_forecast",
    "week_ending date, series string, weekly_trips double",
    order=("series", "week_ending"),
)
EFFECTS_PANEL = CsvReport(
    "effects_entering_trips",
    f"outcome string, method string, {_EFFECT_SCHEMA}, significant string",
    order=("outcome", "method"),
)
HOURLY_PROFILE = CsvReport(
    "hourly_demand_profile",
    "hour int, area string, day_type string, trips bigint, share_of_day_pct double",
    order=("area", "day_type", "hour"),
    decimals=3,
)
OPPORTUNITY_GRID = CsvReport(
    "cluster_time_opportunity",
    f"{_SEGMENT_TIME_SCHEMA}, trips_2025 bigint, {_ECONOMICS_SCHEMA}, opportunity_usd_low double, opportunity_usd_mid double, "
    "opportunity_usd_high double",
    order=("segment_id", "time_block"),
    decimals=3,
)
KPI_TILES = CsvReport(
    "kpi_tiles",
    "tile_order int, kpi string, value double, format string, note string",
    order=("tile_order",),
)
