"""CSV readers and writers for reports, dashboards and small results passed between pipeline stages."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cordonlens.functions.numeric import (
    Decimals,
    Rounding,
    round_half_even,
    round_columns,
)
from cordonlens.runtime import run_concurrently
from cordonlens.sources.paths import Location, MissingInputError

# Escape quotes by doubling them (RFC 4180), and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV file with a header, matching columns by position. Empty fields are null, or empty strings if quoted."""
    return spark.read.csv(
        path, schema, multiLine=True, mode="FAILFAST", nullValue="\0", **_CSV_OPTIONS
    )


def read_leading_columns(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an external file with `read_csv`, dropping any trailing columns not declared in `schema`."""
    num_columns = len(spark.read.csv(path, multiLine=True, **_CSV_OPTIONS).columns)
    extra_columns = [
        f"extra_{position}" for position in range(len(schema.split(",")), num_columns)
    ]
    return read_csv(
        spark, path, ", ".join([schema, *(f"{name} string" for name in extra_columns)])
    ).drop(*extra_columns)


def parse_sort_keys(*keys: str) -> list[Column]:
    """Convert column names to sort expressions with nulls last. A leading minus sign means descending."""
    return [
        F.desc_nulls_last(key[1:]) if key.startswith("-") else F.asc_nulls_last(key)
        for key in keys
    ]


@dataclass(frozen=True, eq=False)
class CsvReport:
    """The schema, sort order and rounding of a report stored as a single `<name>.csv` file.

    A single task writes the file. This suits reports whose row count scales with dates or zones rather than with
    trips; use Parquet for anything larger.
    """

    name: str
    schema: str
    order: tuple[str, ...]
    decimals: Decimals = None
    rounding: Rounding = round_half_even

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    def write(self, frame: DataFrame, report_dir: str) -> None:
        """Write the report, overwriting any existing version."""
        columns = [column.split()[0] for column in self.schema.split(",")]
        sorted_df = (
            frame.repartition(1)
            .sortWithinPartitions(*parse_sort_keys(*self.order))
            .selectExpr(*columns)
        )
        writer = (
            round_columns(sorted_df, self.decimals, self.rounding)
            .write.format("csv")
            .options(**_CSV_OPTIONS)
        )
        Location(frame.sparkSession, report_dir).publish_file(self.file_name, writer)

    def exists(self, spark: SparkSession, report_dir: str) -> bool:
        return Location(spark, f"{report_dir}/{self.file_name}").exists()

    def read(self, spark: SparkSession, report_dir: str) -> DataFrame:
        if not self.exists(spark, report_dir):
            raise MissingInputError(
                f"{self.file_name} is not in {report_dir}; run the stage that writes it first"
            )
        return read_csv(spark, f"{report_dir}/{self.file_name}", self.schema)


def write_reports(
    spark: SparkSession, tables: Mapping[CsvReport, DataFrame], report_dir: str
) -> None:
    """Write reports concurrently, since a single report would underutilize the cluster."""
    run_concurrently(
        spark,
        [partial(report.write, frame, report_dir) for report, frame in tables.items()],
    )
