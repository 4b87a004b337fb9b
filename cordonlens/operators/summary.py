"""Additive measures and the ratio KPIs derived from them.

A "summary" is any DataFrame with the measure columns, at any grain: individual trips, the stored hourly table or a
coarser rollup. The analyses only sum its rows, so results are the same at every grain. Sums are partially aggregated
before the shuffle, so a high-volume zone or day does not cause data skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cordonlens.config import DateRange, MatchedPeriods
from cordonlens.functions.dates import expand_to_full_months, within
from cordonlens.functions.labels import PLATFORMS
from cordonlens.functions.numeric import percent_change
from cordonlens.sources.schemas import MEASURES, TAXI

# Ratio KPIs are ratios of sums, never means of ratios. Trips with a null amount still count in the denominator.
_KPI_FORMULAS = {
    "trips": "{trips}",
    "avg_cost": "try_divide({sum_rider_cost}, {trips})",
    "avg_base_fare": "try_divide({sum_base_fare}, {trips})",
    "avg_miles": "try_divide({sum_miles}, {trips})",
    "mph": "try_divide({sum_miles}, {sum_trip_seconds} / 3600)",
    "pay_hr": "try_divide({sum_driver_pay}, {sum_trip_seconds} / 3600)",
    "wait_min": "try_divide({sum_wait_seconds}, {wait_trips}) / 60",
    "margin_per_trip": "try_divide({sum_base_fare} - {sum_driver_pay}, {trips})",
    "toll_revenue": "{sum_cbd_fee}",
    "tolled_trips": "{tolled_trips}",
}

CHANGE_COLUMNS = ("trips_pct", "cost_pct", "speed_pct", "pay_hr_pct", "wait_change_min")
DAILY_KEYS = ("month", "trip_date", "company", "trip_group", "in_control")


def as_summary(trips: DataFrame) -> DataFrame:
    """Convert cleaned trips to a summary with one row per trip."""
    return trips.selectExpr(
        "*",
        "1L AS trips",
        "miles AS sum_miles",
        "trip_seconds AS sum_trip_seconds",
        "rider_cost AS sum_rider_cost",
        "base_fare AS sum_base_fare",
        "driver_pay AS sum_driver_pay",
        "tips AS sum_tips",
        "cbd_fee AS sum_cbd_fee",
        "bigint(cbd_fee > 0) AS tolled_trips",
        "double(wait_seconds) AS sum_wait_seconds",
        f"if(dataset = '{TAXI}', NULL, bigint(wait_seconds IS NOT NULL)) AS wait_trips",
    )


def roll_up(summary: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate the summary to a coarser grain. A measure stays null if all its values in a group are null."""
    return summary.groupBy(*keys).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in MEASURES)
    )


def aggregate_daily_totals(summary_with_control: DataFrame) -> DataFrame:
    """Aggregate to `DAILY_KEYS`, the coarsest grain that supports the trend checks, daily estimates and forecast."""
    return roll_up(summary_with_control, *DAILY_KEYS)


def filter_by_date_ranges(summary: DataFrame, *ranges: DateRange) -> DataFrame:
    """Filter to rows whose `trip_date` falls within any of the ranges.

    The month partition column, if present, is also filtered to enable partition pruning.
    """
    partition_cols = [
        name for name in ("file_month", "month") if name in summary.columns
    ]
    if partition_cols:
        summary = summary.where(
            within(
                partition_cols[0],
                *(expand_to_full_months(span.first, span.last) for span in ranges),
            )
        )
    return summary.where(within("trip_date", *ranges))


def filter_by_companies(summary: DataFrame, *companies: str) -> DataFrame:
    """Filter by company. If all are platforms, also filter trip-level data by `licence` for predicate pushdown."""
    licences = [licence for licence, name in PLATFORMS.items() if name in companies]
    if "licence" in summary.columns and set(companies) <= set(PLATFORMS.values()):
        summary = summary.where(F.col("licence").isin(*licences))
    return summary.where(F.col("company").isin(*companies))


def _kpi_columns(condition: str = "", suffix: str = "") -> list[Column]:
    filter_clause = f" FILTER (WHERE {condition})" if condition else ""
    sum_exprs = {name: f"sum({name}){filter_clause}" for name in MEASURES}
    return [
        F.expr(f"{formula.format(**sum_exprs)} AS {kpi}{suffix}")
        for kpi, formula in _KPI_FORMULAS.items()
    ]


def compute_kpis(summary: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute all KPIs grouped by `keys`. Select only those needed so that column pruning skips the rest.

    Taxi trips have durations but no driver pay, so group or filter by company when using `pay_hr` or `margin_per_trip`.
    """
    return summary.groupBy(*keys).agg(*_kpi_columns())


def filter_matched_periods(df: DataFrame, periods: MatchedPeriods) -> DataFrame:
    """Filter to rows in either period and add the `is_before` and `is_after` flags."""
    flags = {
        f"is_{name}": within("trip_date", span)
        for name, span in periods._asdict().items()
    }
    return filter_by_date_ranges(df, *periods).withColumns(flags)


def compute_paired_kpis(
    summary: DataFrame, periods: MatchedPeriods, *keys: Column | str
) -> DataFrame:
    """Compute `<kpi>_before` and `<kpi>_after` per key in a single pass. KPIs are null for a period with no trips."""
    columns = _kpi_columns("is_before", "_before") + _kpi_columns("is_after", "_after")
    return filter_matched_periods(summary, periods).groupBy(*keys).agg(*columns)


def compute_kpi_changes(
    summary: DataFrame, periods: MatchedPeriods, *keys: Column | str
) -> DataFrame:
    """Add the five `CHANGE_COLUMNS` to the output of `compute_paired_kpis`, keeping keys with trips in both periods."""
    changes = {
        "trips_pct": percent_change("trips_after", "trips_before"),
        "cost_pct": percent_change("avg_cost_after", "avg_cost_before"),
        "speed_pct": percent_change("mph_after", "mph_before"),
        "pay_hr_pct": percent_change("pay_hr_after", "pay_hr_before"),
        "wait_change_min": F.expr("wait_min_after - wait_min_before"),
    }
    return (
        compute_paired_kpis(summary, periods, *keys)
        .where("trips_before > 0 AND trips_after > 0")
        .withColumns(changes)
    )
