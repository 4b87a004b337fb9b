"""Streaming jobs that merge each micro-batch of trips into an aggregate table.

Totals are stored in the table rather than in streaming state, so there is no watermark and late data is never dropped.
Each batch rewrites only the affected partitions. The batch ID is committed atomically with its rows, so a batch
replayed after a restart is detected and skipped. Non-additive metrics, such as ratios and running totals, are
computed at read time and are therefore always consistent with all ingested data.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cordonlens.config import Study
from cordonlens.functions.labels import NAMED_COMPANIES
from cordonlens.operators import toll_area
from cordonlens.operators.panels import (
    ControlGroup,
    select_cohort,
    compute_control_ratios,
)
from cordonlens.operators.summary import as_summary, compute_kpis, filter_by_companies
from cordonlens.operators.trips import clean_trips, conform
from cordonlens.operators.zones import with_control_flag, build_zone_dimension
from cordonlens.runtime import union_all
from cordonlens.sources.paths import Location
from cordonlens.sources.raw_trips import read_trip_files
from cordonlens.sources.schemas import DATASETS, MEASURES, RIDESHARE
from cordonlens.sources.summary_store import STREAM, SummaryStore
from cordonlens.sources.totals_table import TotalsTable
from cordonlens.sources.zone_tables import ZoneTables

# Number of batches for which a DataFrame returned by `result` remains readable while the stream is running.
_BATCHES_TO_RETAIN = 10


def _get_measure_types(*names: str) -> dict[str, str]:
    return {name: MEASURES[name] for name in names}


def stream_new_files(
    spark: SparkSession, landing_dir: str, dataset: str, files_per_batch: int
) -> DataFrame:
    """Stream the paths of a dataset's new files, so each batch can read its files with their own schemas."""
    return (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("maxFilesPerTrigger", files_per_batch)
        # By default, Spark ignores files more than a week older than the latest file.
        .option("maxFileAge", "36500d")
        .option("recursiveFileLookup", True)
        .load(f"{landing_dir}/{dataset}")
        .select(F.lit(dataset).alias("dataset"), "path")
    )


class Monitor(ABC):
    """Base class for streaming raw trips into an aggregate table. `folder` holds the table and the checkpoint."""

    datasets = DATASETS

    def __init__(
        self, spark: SparkSession, zones_dir: str, folder: str, study: Study = Study()
    ):
        self.spark = spark
        self.zones = ZoneTables(spark, zones_dir)
        self.folder = folder
        self.study = study
        self._checkpoint = Location(spark, folder) / "_checkpoint"

    @property
    @abstractmethod
    def table(self) -> TotalsTable:
        """Target table for the totals."""

    @abstractmethod
    def increments(self, raw_dfs: Mapping[str, DataFrame]) -> DataFrame:
        """Return each raw trip's contribution to the totals."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the report for all trips ingested so far."""

    def start(
        self, landing_dir: str, files_per_batch: int = 1000, interval: str | None = None
    ) -> StreamingQuery:
        """Start ingesting the Parquet files that land in `<landing_dir>/<dataset>`.

        With an `interval` such as "10 minutes", run until stopped; otherwise, stop after processing available files.
        A table written under a different checkpoint is rejected because its ingested files cannot be determined.
        """
        self.table.open_for_writing(sole_source=self._source())
        files_df = union_all(
            stream_new_files(self.spark, landing_dir, name, files_per_batch)
            for name in self.datasets
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = files_df.writeStream.foreachBatch(self._add_batch).option(
            "checkpointLocation", str(self._checkpoint)
        )
        return writer.trigger(**trigger).start()

    def _source(self) -> str:
        """Return the stream's source name. It includes the query ID because batch IDs restart with each checkpoint."""
        metadata = self._checkpoint / "metadata"
        return f"{STREAM} {json.loads(metadata.read_text())['id'] if metadata.exists() else 'not yet started'}"

    def _add_batch(self, files_df: DataFrame, batch_id: int) -> None:
        paths = dict(files_df.groupBy("dataset").agg(F.collect_list("path")).collect())
        raw_dfs = {
            name: read_trip_files(self.spark, name, paths.get(name, []))
            for name in self.datasets
        }
        self.table.add(self.increments(raw_dfs), {self._source(): batch_id})
        self.table.discard_superseded(spare=_BATCHES_TO_RETAIN)

    def _valid_trips(self, raw_dfs: Mapping[str, DataFrame]) -> DataFrame:
        return as_summary(
            clean_trips(
                conform(raw_dfs, self.study.limits), self.zones.sets, self.study.limits
            )
        )


class HourlySummary(Monitor):
    """Maintains the hourly summary. Analyses read its output the same way as a batch-ingested summary."""

    @cached_property
    def table(self) -> TotalsTable:
        return SummaryStore(self.spark, self.folder).table

    def increments(self, raw_dfs: Mapping[str, DataFrame]) -> DataFrame:
        return self._valid_trips(raw_dfs).withColumn("late_trips", F.lit(0))

    def result(self) -> DataFrame:
        return self.table.read().drop("late_trips")


class TollRevenue(Monitor):
    """Tracks daily and cumulative toll revenue for each named company."""

    @cached_property
    def table(self) -> TotalsTable:
        keys = {"trip_date": "date", "company": "string"}
        return TotalsTable(
            self.spark,
            self.folder,
            keys,
            _get_measure_types("trips", "tolled_trips", "sum_cbd_fee"),
        )

    def increments(self, raw_dfs: Mapping[str, DataFrame]) -> DataFrame:
        return filter_by_companies(self._valid_trips(raw_dfs), *NAMED_COMPANIES)

    def result(self) -> DataFrame:
        running_total = F.sum("toll_revenue").over(
            Window.partitionBy("company").orderBy("trip_date")
        )
        return (
            self.table.read()
            .withColumnRenamed("sum_cbd_fee", "toll_revenue")
            .withColumn("revenue_to_date", running_total)
        )


class ZoneTollShare(Monitor):
    """Detects zones whose monthly toll charges no longer match the zone sets."""

    datasets = (RIDESHARE,)

    @cached_property
    def table(self) -> TotalsTable:
        keys = {"zone_id": "bigint", "month": "date"}
        return TotalsTable(
            self.spark, self.folder, keys, _get_measure_types("trips", "tolled_trips")
        )

    def increments(self, raw_dfs: Mapping[str, DataFrame]) -> DataFrame:
        return toll_area.extract_same_zone_charges(raw_dfs[RIDESHARE], self.study)

    def result(self) -> DataFrame:
        return toll_area.compare_with_zone_sets(
            self.table.read(), self.zones.sets, self.study
        )


class DailyControlRatio(Monitor):
    """Tracks each treated group's daily trips and speed relative to the uptown control group."""

    datasets = (RIDESHARE,)

    @cached_property
    def table(self) -> TotalsTable:
        keys = {"trip_date": "date", "grp": "string"}
        return TotalsTable(self.spark, self.folder, keys, MEASURES)

    def increments(self, raw_dfs: Mapping[str, DataFrame]) -> DataFrame:
        zone_dim_df = build_zone_dimension(
            self.zones.lookup, self.zones.sets, self.study
        )
        focal_trips_df = filter_by_companies(
            self._valid_trips(raw_dfs), self.study.focal_company
        )
        return select_cohort(
            with_control_flag(focal_trips_df, zone_dim_df), ControlGroup.UPTOWN
        )

    def result(self) -> DataFrame:
        return compute_control_ratios(
            compute_kpis(self.table.read(), "trip_date", "grp")
        )
