"""Readers for raw trips, stored either as one table per dataset or as the published monthly files."""

import re
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cordonlens.functions.dates import parse_month, expand_to_full_months, within
from cordonlens.runtime import (
    run_concurrently,
    estimate_size_bytes,
    create_literal_df,
    union_all,
)
from cordonlens.sources.paths import Location, MissingInputError
from cordonlens.sources.schemas import (
    DATASETS,
    FEE_COLUMN,
    RIDESHARE,
    TAXI,
    TRIP_COLUMNS,
    raw_trip_schema,
)

TRIP_TABLES = {RIDESHARE: "rideshare_trips.parquet", TAXI: "taxi_trips.parquet"}

# The months to select for each dataset. None selects all months.
MonthsByDataset = Mapping[str, Collection[date] | None]


class DatasetMonth(NamedTuple):
    """A (dataset, month) pair: the grain at which trips are published and summarized."""

    dataset: str
    month: date

    def __str__(self) -> str:
        return f"{self.dataset} {self.month:%Y-%m}"


class RawTrips(ABC):
    """Base reader for a directory of raw trips. Every layout returns the declared schema, including `file_month`."""

    def __init__(self, spark: SparkSession, raw_dir: str):
        self.spark = spark
        self.folder = Location(spark, raw_dir)

    @abstractmethod
    def read(self, dataset: str, months: Collection[date] | None = None) -> DataFrame:
        """Read a dataset, optionally limited to the given file months."""

    @abstractmethod
    def published(self, requested_months: MonthsByDataset) -> set[DatasetMonth]:
        """Return the requested (dataset, month) pairs that are available in the source."""

    @abstractmethod
    def size_in_bytes(self) -> int:
        """Return the total size of all raw files."""

    @abstractmethod
    def stored_columns(self, dataset: str) -> list[tuple[str, str]]:
        """Return the distinct (column name, type) pairs in a dataset's files, with names exactly as stored."""

    def _no_rows(self, dataset: str) -> DataFrame:
        return create_literal_df(self.spark, [], raw_trip_schema(dataset))


class TripTables(RawTrips):
    """Reader for one Parquet table per dataset, with `file_month` as a data column or a partition column."""

    @cached_property
    def tables(self) -> dict[str, str]:
        existing_tables = self.folder.glob("*_trips.parquet")
        return {
            dataset: f"{self.folder}/{name}"
            for dataset, name in TRIP_TABLES.items()
            if name in existing_tables
        }

    def read(self, dataset: str, months: Collection[date] | None = None) -> DataFrame:
        if dataset not in self.tables or (months is not None and not months):
            return self._no_rows(dataset)
        raw_df = self.spark.read.schema(raw_trip_schema(dataset)).parquet(
            self.tables[dataset]
        )
        if months is None:
            return raw_df
        month_literals = ", ".join(f"DATE '{month}'" for month in sorted(months))
        # The range predicate is pushed down to the Parquet scan; the IN filter then drops unrequested months.
        return raw_df.where(
            within("file_month", expand_to_full_months(min(months), max(months)))
        ).where(f"trunc(file_month, 'month') IN ({month_literals})")

    def published(self, requested_months: MonthsByDataset) -> set[DatasetMonth]:
        actions = [
            partial(self._published, dataset, months)
            for dataset, months in requested_months.items()
        ]
        return set().union(*run_concurrently(self.spark, actions))

    def size_in_bytes(self) -> int:
        return sum(estimate_size_bytes(self.read(dataset)) for dataset in self.tables)

    def stored_columns(self, dataset: str) -> list[tuple[str, str]]:
        return (
            self.spark.read.parquet(self.tables[dataset]).dtypes
            if dataset in self.tables
            else []
        )

    def _published(
        self, dataset: str, months: Collection[date] | None
    ) -> set[DatasetMonth]:
        """List available months from partition directory names, or scan the table if it has no such partitions."""
        if partition_dirs := (self.folder / TRIP_TABLES[dataset]).glob(
            "file_month=????-??-??"
        ):
            file_dates = [
                date.fromisoformat(name.partition("=")[2]) for name in partition_dirs
            ]
        else:
            file_dates = [
                file_date
                for (file_date,) in self.read(dataset, months)
                .select("file_month")
                .distinct()
                .collect()
            ]
        available = {
            DatasetMonth(dataset, file_date.replace(day=1)) for file_date in file_dates
        }
        return {
            dataset_month
            for dataset_month in available
            if months is None or dataset_month.month in months
        }


class _MonthlyFile(NamedTuple):
    unit: DatasetMonth
    path: str
    name_prefix: str


class MonthlyFiles(RawTrips):
    """Reader for one Parquet file or directory per dataset and month, with the month encoded only in its name.

    Names look like `fhvhv_tripdata_2025-01.parquet` or `fhvhv/month=2025-01`. The schema may drift between months:
    columns may be added or removed, or change case or type. Rows include `has_fee_column`, which distinguishes
    a missing toll fee column from a null fee.
    """

    _NAME = re.compile(
        r"(?P<prefix>\w+[_=])(?P<month>[1-9]\d{3}-(0[1-9]|1[0-2]))(-01)?(\.parquet)?"
    )

    @cached_property
    def files(self) -> list[_MonthlyFile]:
        monthly_files = []
        for dataset in DATASETS:
            for path in self.folder.glob(f"{dataset}_*") + self.folder.glob(
                f"{dataset}/*"
            ):
                if name_match := self._NAME.fullmatch(path.rpartition("/")[2]):
                    dataset_month = DatasetMonth(
                        dataset, parse_month(name_match["month"])
                    )
                    monthly_files.append(
                        _MonthlyFile(
                            dataset_month, f"{self.folder}/{path}", name_match["prefix"]
                        )
                    )
        return monthly_files

    def read(self, dataset: str, months: Collection[date] | None = None) -> DataFrame:
        paths_by_schema_and_prefix = defaultdict(list)
        for file, schema in self._schemas(dataset, months).items():
            paths_by_schema_and_prefix[schema, file.name_prefix].append(file.path)
        if not paths_by_schema_and_prefix:
            return self._no_rows(dataset).selectExpr("*", "false AS has_fee_column")
        return union_all(
            self._scan(dataset, schema, prefix, paths)
            for (schema, prefix), paths in paths_by_schema_and_prefix.items()
        )

    def published(self, requested_months: MonthsByDataset) -> set[DatasetMonth]:
        return {
            file.unit
            for dataset, months in requested_months.items()
            for file in self._files_of(dataset, months)
        }

    def size_in_bytes(self) -> int:
        return sum(
            Location(self.spark, file.path).size_in_bytes() for file in self.files
        )

    def stored_columns(self, dataset: str) -> list[tuple[str, str]]:
        fields = (
            field for schema in self._schemas(dataset).values() for field in schema
        )
        return list(
            dict.fromkeys(
                (field.name, field.dataType.simpleString()) for field in fields
            )
        )

    def _files_of(
        self, dataset: str, months: Collection[date] | None
    ) -> list[_MonthlyFile]:
        dataset_files = [file for file in self.files if file.unit.dataset == dataset]
        return (
            dataset_files
            if months is None
            else [file for file in dataset_files if file.unit.month in months]
        )

    def _schemas(
        self, dataset: str, months: Collection[date] | None = None
    ) -> dict[_MonthlyFile, StructType]:
        selected_files = self._files_of(dataset, months)
        return dict(
            zip(
                selected_files,
                _read_schemas(self.spark, [file.path for file in selected_files]),
                strict=True,
            )
        )

    def _scan(
        self, dataset: str, schema: StructType, name_prefix: str, paths: list[str]
    ) -> DataFrame:
        month_expr = F.expr(
            f"CAST(left(substring_index(_metadata.file_path, '/{name_prefix}', -1), 7) AS date)"
        )
        return _conformed(self.spark, dataset, schema, paths, month_expr)


def read_trip_files(
    spark: SparkSession, dataset: str, paths: Sequence[str]
) -> DataFrame:
    """Read individual Parquet files into one DataFrame with the dataset's declared columns, allowing schema drift.

    A file without a `file_month` column must have the month (YYYY-MM) in its name or in a `file_month=...` directory.
    """
    escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]
    paths_by_schema = defaultdict(list)
    for path, schema in zip(
        escaped_paths, _read_schemas(spark, escaped_paths), strict=True
    ):
        paths_by_schema[schema].append(path)
    month_from_name = F.regexp_substr("_metadata.file_name", F.lit("[0-9]{4}-[0-9]{2}"))
    month_from_partition = F.regexp_extract(
        "_metadata.file_path", "/file_month=([0-9-]+)/", 1
    )
    missing_month_error = F.raise_error(
        F.format_string("cannot tell the month of %s", "_metadata.file_name")
    )

    def build_month_expr(schema: StructType) -> Column:
        month_columns = [
            F.col(name) for name in schema.names if name.lower() == "file_month"
        ]
        return F.coalesce(
            *(
                value.try_cast("date")
                for value in (*month_columns, month_from_partition, month_from_name)
            ),
            missing_month_error,
        )

    scans = [
        _conformed(spark, dataset, schema, group_paths, build_month_expr(schema))
        for schema, group_paths in paths_by_schema.items()
    ]
    return union_all(scans or [create_literal_df(spark, [], raw_trip_schema(dataset))])


def _read_schemas(spark: SparkSession, paths: Sequence[str]) -> list[StructType]:
    """Return the schema of each path, reading one Parquet footer per path."""
    return [
        frame.schema
        for frame in run_concurrently(
            spark, [partial(spark.read.parquet, path) for path in paths]
        )
    ]


def _conformed(
    spark: SparkSession,
    dataset: str,
    schema: StructType,
    paths: list[str],
    month_expr: Column,
) -> DataFrame:
    """Read files that share a schema in a single scan and cast them to the dataset's declared schema."""
    source_columns = {name.lower(): f"`{name}`" for name in schema.names}
    cast_exprs = (
        f"try_cast({source_columns.get(c, 'NULL')} AS {dtype}) AS {c}"
        for c, dtype in TRIP_COLUMNS[dataset].items()
    )
    raw_df = spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
    has_fee_column = F.lit(FEE_COLUMN in source_columns).alias("has_fee_column")
    return raw_df.select(
        month_expr.alias("file_month"), *map(F.expr, cast_exprs), has_fee_column
    )


def open_raw_trips(spark: SparkSession, raw_dir: str) -> RawTrips:
    """Detect the layout of the raw trips in `raw_dir` and return the matching reader."""
    if (table_reader := TripTables(spark, raw_dir)).tables:
        return table_reader
    if (monthly_reader := MonthlyFiles(spark, raw_dir)).files:
        return monthly_reader
    raise MissingInputError(
        f"{raw_dir} holds neither trip tables nor monthly trip files"
    )
