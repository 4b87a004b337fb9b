"""Check the stored summary for missing months, volume anomalies and implausible values."""

import logging

from pyspark.sql import DataFrame, SparkSession

from cordonlens.config import Study
from cordonlens.functions.dates import month_range
from cordonlens.jobs import reports
from cordonlens.operators import audits, comparisons
from cordonlens.runtime import create_literal_df
from cordonlens.sources.csv_files import CsvReport, write_reports
from cordonlens.sources.schemas import DATASETS
from cordonlens.sources.summary_store import SummaryStore

_log = logging.getLogger(__name__)


def run(
    spark: SparkSession, summary_dir: str, study: Study = Study()
) -> dict[str, DataFrame]:
    """Audit the entire summary store against the months expected in `study.history`."""
    store = SummaryStore(spark, summary_dir)
    summary = store.read()
    partition_counts = len(store.stored_units()), len(DATASETS) * len(
        study.history.months
    )
    _log.info("the summary has %d units; %d are expected", *partition_counts)
    return {
        "summary_units": create_literal_df(
            spark, [partition_counts], "stored int, expected int"
        ),
        "monthly_volumes": audits.monthly_volumes(summary),
        "summary_coverage": audits.check_coverage(summary, study.history),
    }


def run_month_audit(
    spark: SparkSession, summary_dir: str, month: str = "2025-01"
) -> dict[str, DataFrame]:
    """Audit one month, given as YYYY-MM. Only that month's partitions are read."""
    date_range = month_range(month)
    return {
        "month_audit": audits.build_sanity_report(
            SummaryStore(spark, summary_dir).read(date_range), date_range
        )
    }


def write(
    spark: SparkSession,
    summary_dir: str,
    output_dir: str,
    month: str = "2025-01",
    study: Study = Study(),
) -> dict[CsvReport, DataFrame]:
    """Write the rounded monthly volume, month audit and headline reports, and return the unrounded DataFrames."""
    store = SummaryStore(spark, summary_dir)
    tables = {
        reports.SUMMARY_MONTHS: audits.monthly_volumes(store.read()),
        reports.MONTH_AUDIT: run_month_audit(spark, summary_dir, month)["month_audit"],
        reports.HEADLINE: comparisons.compare_before_after(
            store.read(*study.headline_periods), study
        ),
    }
    write_reports(spark, tables, output_dir)
    return tables
