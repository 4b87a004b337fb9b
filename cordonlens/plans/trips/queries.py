"""Cleaned trips, their distributions, and the summaries built from them."""

from pyspark.sql import DataFrame, SparkSession

from cordonlens.functions.dates import month_range
from cordonlens.jobs import compaction
from cordonlens.jobs.ingest import Ingest, build_summary
from cordonlens.operators.trips import CLEAN_COLUMNS
from cordonlens.plans.inputs import STUDY, Inputs
from cordonlens.runtime import new_scratch_path
from cordonlens.sources.schemas import RIDESHARE, TAXI


def clean_rideshare_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid rideshare trips with their company, trip group, rider cost and wait time."""
    return Inputs(spark, data_dir).trips(RIDESHARE).selectExpr(*CLEAN_COLUMNS)


def clean_taxi_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid taxi trips with the same schema as rideshare trips."""
    return Inputs(spark, data_dir).trips(TAXI).selectExpr(*CLEAN_COLUMNS)


def build_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly summary of all raw files and read it back."""
    return build_summary(
        spark, data_dir, data_dir, new_scratch_path(spark, "summary"), STUDY
    ).read()


def build_summary_month(
    spark: SparkSession, data_dir: str, month: str = "2025-01"
) -> DataFrame:
    """Write the hourly summary of one month's files and read it back."""
    return build_summary(
        spark,
        data_dir,
        data_dir,
        new_scratch_path(spark, "summary"),
        STUDY,
        month_range(month),
    ).read()


def zone_to_zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an hourly summary that is also grouped by dropoff zone and read it back."""
    return build_summary(
        spark,
        data_dir,
        data_dir,
        new_scratch_path(spark, "routes"),
        STUDY,
        by_route=True,
    ).read()


def merge_late_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving trips from later months' files into the stored summary and return the affected rows."""
    ingest = Ingest.at(
        spark, data_dir, data_dir, Inputs(spark, data_dir).store_summary(), STUDY
    )
    ingest.merge_late_trips()
    return ingest.store.rows_with_late_trips()


def compact_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving trips into the stored summary, compact it to plain Parquet and read the result back."""
    summary_dir = Inputs(spark, data_dir).store_summary()
    Ingest.at(spark, data_dir, data_dir, summary_dir, STUDY).merge_late_trips()
    return compaction.run(spark, summary_dir, new_scratch_path(spark, "compacted"))
