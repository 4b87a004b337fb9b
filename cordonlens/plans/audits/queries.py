"""Data quality checks for raw files, cleaned trips and the stored summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cordonlens.functions.dates import month_range
from cordonlens.jobs import quarantine, summary_audit
from cordonlens.operators import audits
from cordonlens.plans.inputs import STUDY, Inputs
from cordonlens.runtime import new_scratch_path, union_all
from cordonlens.sources.schemas import DATASETS, RIDESHARE


def raw_toll_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and toll total for each raw rideshare file."""
    return audits.raw_toll_totals(Inputs(spark, data_dir).raw.read(RIDESHARE))


def audit_repeated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate and resubmitted rows inflate each file's trip count and toll total."""
    raw = Inputs(spark, data_dir).raw
    return union_all(
        audits.count_duplicate_trips(raw.read(dataset), dataset) for dataset in DATASETS
    )


def quarantine_invalid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw trips that fail validation, recording the first failed rule for each."""
    return quarantine.run(
        spark, data_dir, new_scratch_path(spark, "quarantine"), STUDY
    )["quarantined_trips"].drop("raw")


def audit_missing_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid trips with missing cost, pay or wait time, and measure how much average cost is understated."""
    return audits.count_missing_measures(Inputs(spark, data_dir).trips())


def audit_toll_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the tolls expected from the zone sets with the tolls actually charged."""
    return audits.reconcile_toll_charges(Inputs(spark, data_dir).trips(), STUDY)


def panel_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range and data density for each company and trip group."""
    return audits.compute_panel_extent(Inputs(spark, data_dir).summary())


def audit_summary_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored summary's monthly volumes and toll totals."""
    return summary_audit.run(spark, Inputs(spark, data_dir).store_summary(), STUDY)[
        "monthly_volumes"
    ]


def audit_summary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find expected dataset-months that are missing from the stored summary or have days with no trips."""
    return summary_audit.run(spark, Inputs(spark, data_dir).store_summary(), STUDY)[
        "summary_coverage"
    ]


def audit_one_month(
    spark: SparkSession, data_dir: str, month: str = "2025-01"
) -> DataFrame:
    """Return trips, tolls, cost and speed by company and trip group for one month of the stored summary."""
    summary_dir = Inputs(spark, data_dir).store_summary(months=month_range(month))
    return summary_audit.run_month_audit(spark, summary_dir, month)["month_audit"]


def write_summary_reports(
    spark: SparkSession, data_dir: str, month: str = "2025-01"
) -> DataFrame:
    """Write the summary audit reports and headline comparison, and return each value before and after rounding."""

    def unpivot_measures(table: DataFrame, value_col: str) -> DataFrame:
        label_cols = [column for column, dtype in table.dtypes if dtype == "string"]
        labelled = table.withColumn("row_label", F.concat_ws("/", *label_cols)).drop(
            *label_cols
        )
        return labelled.unpivot("row_label", None, "measure", value_col)

    reports_dir = new_scratch_path(spark, "reports")
    tables = summary_audit.write(
        spark, Inputs(spark, data_dir).store_summary(), reports_dir, month, STUDY
    )
    return union_all(
        unpivot_measures(table, "unrounded")
        .join(
            unpivot_measures(report.read(spark, reports_dir), "shown"),
            ["row_label", "measure"],
        )
        .select(F.lit(report.name).alias("report"), "*")
        for report, table in tables.items()
    )
