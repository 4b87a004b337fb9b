"""Data quality checks on the raw files, cleaned trips and stored summary. Review these before relying on any study."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cordonlens.config import DateRange, Study
from cordonlens.functions.dates import month_label
from cordonlens.functions.labels import PLATFORMS, TAXI_COMPANY, TREATED_GROUPS
from cordonlens.functions.numeric import sum_or_zero
from cordonlens.operators.summary import filter_by_date_ranges, compute_kpis
from cordonlens.runtime import create_literal_df
from cordonlens.sources.schemas import DATASETS, FEE_COLUMN, TRIP_COLUMNS


def raw_toll_totals(raw_df: DataFrame) -> DataFrame:
    """Count rows and sum tolls per source file, before cleaning. Toll revenue is null if all its fees are null."""
    return raw_df.groupBy("file_month").agg(
        F.count("*").alias("trips"), F.sum(FEE_COLUMN).alias("toll_revenue")
    )


def profile_raw_files(raw_df: DataFrame, dataset: str) -> DataFrame:
    """Profile each monthly file: fee column presence, row counts, toll revenue and distinct pickup zones."""
    return raw_df.groupBy(F.lit(dataset).alias("dataset"), "file_month").agg(
        F.bool_or("has_fee_column").alias("has_fee_column"),
        F.count("*").alias("raw_rows"),
        sum_or_zero(FEE_COLUMN).alias("toll_revenue"),
        F.count_if(F.col(FEE_COLUMN) > 0).alias("tolled_rows"),
        F.count_distinct("pulocationid").alias("pickup_zones"),
    )


def count_duplicate_trips(raw_df: DataFrame, dataset: str) -> DataFrame:
    """Count each file's original rows, in-file duplicates and duplicates of earlier files, and sum duplicated tolls.

    Rows are duplicates if they match on everything but their source file. Trips are shuffled once with a count per
    file, so partial aggregation reduces even a heavily duplicated trip to a single row per task.
    """
    file_months = sorted(
        month for (month,) in raw_df.select("file_month").distinct().collect()
    ) or [date.min]
    count_exprs = ", ".join(
        f"struct(DATE '{m}' AS file_month, count_if(file_month = '{m}') AS copies)"
        for m in file_months
    )
    return (
        raw_df.groupBy(*TRIP_COLUMNS[dataset])
        .agg(F.expr(f"filter(array({count_exprs}), file -> file.copies > 0) AS files"))
        .selectExpr(FEE_COLUMN, "posexplode(files) AS (earlier_files, file)")
        .selectExpr(FEE_COLUMN, "file.*", "bigint(earlier_files = 0) AS original")
        .groupBy(F.lit(dataset).alias("dataset"), "file_month")
        .agg(
            F.expr("sum(copies) AS raw_rows"),
            F.expr("sum(original) AS originals"),
            F.expr("sum(original * (copies - 1)) AS repeated_rows"),
            F.expr("sum((1 - original) * copies) AS resent_rows"),
            sum_or_zero(F.expr(f"nullif(copies - original, 0) * {FEE_COLUMN}")).alias(
                "copied_toll"
            ),
        )
    )


def count_missing_measures(trips_df: DataFrame) -> DataFrame:
    """Count cleaned trips with a null cost, pay or wait time per month and company.

    Also reports the average cost both including and excluding trips with a null cost.
    """
    return trips_df.groupBy("month", "company").agg(
        F.expr("count(*) AS trips"),
        F.expr("count_if(rider_cost IS NULL) AS no_cost"),
        F.expr("count_if(driver_pay IS NULL) AS no_pay"),
        F.expr("count_if(wait_seconds IS NULL) AS no_wait"),
        F.expr("sum(rider_cost) / count(*) AS avg_cost"),
        F.expr("avg(rider_cost) AS avg_known_cost"),
    )


def reconcile_toll_charges(trips_df: DataFrame, study: Study) -> DataFrame:
    """Compare the tolls cleaned trips owed under the zone lists to those charged, per month, company and trip group."""
    is_liable = F.col("trip_group").isin(*TREATED_GROUPS) & (
        F.col("trip_date") >= study.toll_start
    )
    toll_rate = F.when(F.col("company") == TAXI_COMPANY, study.taxi_toll).otherwise(
        study.rideshare_toll
    )
    return (
        trips_df.where("trip_group != 'boundary'")
        .withColumn("owed", F.when(is_liable, toll_rate).otherwise(0.0))
        .groupBy("month", "company", "trip_group")
        .agg(
            F.expr("count(*) AS trips"),
            F.expr("count_if(cbd_fee > 0) AS tolled_trips"),
            F.expr("count_if(cbd_fee < owed) AS undercharged"),
            F.expr("count_if(cbd_fee > owed) AS overcharged"),
            F.expr("sum(owed) AS toll_owed"),
            F.expr("sum(cbd_fee) AS toll_charged"),
        )
    )


def monthly_volumes(summary_df: DataFrame) -> DataFrame:
    """Return monthly totals in millions: trips on the named platforms, taxi trips and tolls across all companies."""

    def sum_trips_in_millions(*companies: str):
        return F.sum(F.when(F.col("company").isin(*companies), F.col("trips"))) / 1e6

    volumes_df = summary_df.groupBy("month").agg(
        sum_trips_in_millions(*PLATFORMS.values()).alias("rideshare_m"),
        sum_trips_in_millions(TAXI_COMPANY).alias("yellow_m"),
        F.expr("sum(sum_cbd_fee) / 1e6 AS toll_m"),
    )
    return volumes_df.withColumn("month", month_label("month"))


def check_coverage(summary_df: DataFrame, expected_range: DateRange) -> DataFrame:
    """Report trip counts and days without trips for every expected dataset and month, including missing ones."""
    expected_keys = [
        (dataset, month) for dataset in DATASETS for month in expected_range.months
    ]
    actual_df = summary_df.groupBy("dataset", "month").agg(
        F.expr("sum(trips) AS trips"),
        F.expr("bit_count(bit_or(shiftleft(1L, day(trip_date)))) AS days"),
    )
    return (
        create_literal_df(
            summary_df.sparkSession, expected_keys, "dataset string, month date"
        )
        .join(actual_df, ["dataset", "month"], "left")
        .selectExpr(
            "dataset",
            "month",
            "days IS NOT NULL AS present",
            "coalesce(trips, 0) AS trips",
            "coalesce(days, 0) AS days_with_trips",
            "day(last_day(month)) - coalesce(days, 0) AS days_missing",
        )
    )


def build_sanity_report(summary_df: DataFrame, date_range: DateRange) -> DataFrame:
    """Report trips, toll, cost and speed per company and trip group over a date range.

    Rows are sorted by company, then by descending trip count.
    """
    return (
        compute_kpis(
            filter_by_date_ranges(summary_df, date_range), "company", "trip_group"
        )
        .selectExpr(
            "company", "trip_group", "trips", "toll_revenue AS toll", "avg_cost", "mph"
        )
        .orderBy("company", F.desc("trips"), "trip_group")
    )


def compute_panel_extent(summary_df: DataFrame) -> DataFrame:
    """Compute the date range and exact counts of days, zones, zone-hours and trips per company and trip group.

    Hours are aggregated into a bitmask per zone and day, so the distinct counts only run at the zone-day grain.
    """
    zone_days_df = summary_df.groupBy(
        "company", "trip_group", "pu_zone", "trip_date"
    ).agg(
        F.expr("bit_count(bit_or(shiftleft(1, hour))) AS hours"),
        F.expr("sum(trips) AS trips"),
    )
    return zone_days_df.groupBy("company", "trip_group").agg(
        F.expr("min(trip_date) AS first_date"),
        F.expr("max(trip_date) AS last_date"),
        F.expr("count(DISTINCT trip_date) AS days"),
        F.expr("count(DISTINCT pu_zone) AS zones"),
        F.expr("sum(hours) AS zone_hours"),
        F.expr("sum(trips) AS trips"),
    )
