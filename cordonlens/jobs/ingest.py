"""Incrementally aggregate raw trips into the summary table. This is the only stage that scans all raw trips."""

import logging
import time
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cordonlens.config import DateRange, Study
from cordonlens.operators.summary import as_summary
from cordonlens.operators.trips import clean_trips, conform, late_trips
from cordonlens.runtime import create_literal_df
from cordonlens.sources.raw_trips import (
    MonthsByDataset,
    RawTrips,
    DatasetMonth,
    open_raw_trips,
)
from cordonlens.sources.schemas import DATASETS, HOURLY_KEYS, ROUTE_KEYS
from cordonlens.sources.summary_store import SummaryStore
from cordonlens.sources.zone_tables import ZoneTables

BUILT = "built"
ALREADY_DONE = "already done"
NOT_PUBLISHED = "not published"
FAILED = "failed"

# Spark error substrings that indicate a deliberate cancellation, which must not be retried.
_CANCELLATION_MARKERS = (
    "SPARK_JOB_CANCELLED",
    "SparkContext was shut down",
    "stopped SparkContext",
)

_log = logging.getLogger(__name__)


class IncompleteSummaryError(RuntimeError):
    """Raised when some published files could not be summarised."""


@dataclass
class Ingest:
    """Ingests each raw file into a summary store exactly once, so runs are idempotent and restartable.

    The unit of work is one (dataset, month) partition.

    Attributes:
        bytes_per_write: Approximate size of the raw data aggregated and committed per Spark job. This bounds the
            work lost when a run is interrupted.
        attempts: Maximum attempts per partition before it is reported as failed and skipped.
        pause_seconds: Delay before the first retry. Later retries back off linearly.
    """

    raw: RawTrips
    zone_sets: DataFrame
    store: SummaryStore
    study: Study = Study()
    bytes_per_write: int = 2 * 1024**4
    attempts: int = 3
    pause_seconds: float = 15

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        raw_dir: str,
        zones_dir: str,
        summary_dir: str,
        study: Study = Study(),
        by_route: bool = False,
    ) -> "Ingest":
        """Create an ingest for the given paths. With `by_route`, the summary is also keyed by dropoff zone."""
        store = SummaryStore(
            spark, summary_dir, ROUTE_KEYS if by_route else HOURLY_KEYS
        )
        return cls(
            open_raw_trips(spark, raw_dir),
            ZoneTables(spark, zones_dir).sets,
            store,
            study,
        )

    def refresh(
        self, months: DateRange | None = None, datasets: Collection[str] = DATASETS
    ) -> dict[DatasetMonth, str]:
        """Build published partitions missing from the store, within `months` if given, and return all statuses."""
        self.store.open_for_writing()
        if orphaned_dirs := self.store.table.unused_folders():
            _log.info(
                "leaving out %d half-written or superseded writes, such as %s",
                len(orphaned_dirs),
                orphaned_dirs[0],
            )
        completed = self.store.built_units()
        if months:
            requested = {
                DatasetMonth(dataset, month)
                for dataset in datasets
                for month in months.months
            }
            pending = self.raw.published(
                _group_months_by_dataset(requested - completed)
            )
        else:
            requested = self.raw.published(dict.fromkeys(datasets))
            pending = requested - completed

        failed = [
            partition
            for batch in self._batches(pending)
            for partition in self._build(batch)
        ]
        for retry in range(1, self.attempts):
            if failed:
                time.sleep(self.pause_seconds * retry)
                failed = [partition for partition in failed if self._build([partition])]
        statuses = {
            partition: ALREADY_DONE if partition in completed else NOT_PUBLISHED
            for partition in requested
        }
        return statuses | dict.fromkeys(pending, BUILT) | dict.fromkeys(failed, FAILED)

    def merge_late_trips(self) -> set[DatasetMonth]:
        """Merge valid late-arriving trips into the months they occurred in, and return the newly merged files.

        Late trips are rare, so they are aggregated across all files and each month is rewritten only once.
        """
        self.store.open_for_writing()
        pending = (
            self.raw.published(dict.fromkeys(DATASETS)) - self.store.merged_units()
        )
        if pending:
            trips = late_trips(
                self._conformed(pending),
                self.zone_sets,
                self.study.limits,
                self.study.history.first,
            )
            self.store.add_late_trips(as_summary(trips), pending)
        return pending

    def report(self, statuses: dict[DatasetMonth, str]) -> DataFrame:
        """Return each partition's status, row count, trips and toll revenue. Totals are null for unbuilt partitions."""
        agg_exprs = {
            "summary_rows": "count(*)",
            "trips": "sum(trips)",
            "toll_revenue": "sum(sum_cbd_fee)",
        }
        totals = self.store.table.read(statuses).groupBy(*DatasetMonth._fields)
        totals = totals.agg(
            *(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items())
        )
        rows = [(*partition, status) for partition, status in statuses.items()]
        default_expr = f"if(status IN ('{BUILT}', '{ALREADY_DONE}'), 0, NULL)"
        return (
            create_literal_df(
                self.raw.spark, rows, "dataset string, month date, status string"
            )
            .join(totals, list(DatasetMonth._fields), "left")
            .selectExpr(
                *DatasetMonth._fields,
                "status",
                *(f"coalesce({name}, {default_expr}) AS {name}" for name in agg_exprs),
            )
        )

    def _batches(
        self, partitions: Collection[DatasetMonth]
    ) -> list[list[DatasetMonth]]:
        """Split partitions into chronological batches, sized according to the raw data volume."""
        ordered = sorted(
            partitions, key=lambda partition: (partition.month, partition.dataset)
        )
        batch_size = max(
            1, len(ordered) * self.bytes_per_write // max(1, self.raw.size_in_bytes())
        )
        return [
            ordered[start : start + batch_size]
            for start in range(0, len(ordered), batch_size)
        ]

    def _conformed(self, partitions: Collection[DatasetMonth]) -> DataFrame:
        raw_dfs = {
            dataset: self.raw.read(dataset, months)
            for dataset, months in _group_months_by_dataset(partitions).items()
            if months
        }
        return conform(raw_dfs, self.study.limits)

    def _build(self, partitions: Sequence[DatasetMonth]) -> list[DatasetMonth]:
        """Build partitions in one job and return those that failed. A failed batch is bisected to isolate them."""
        try:
            trips = clean_trips(
                self._conformed(partitions), self.zone_sets, self.study.limits
            )
            self.store.add_units(as_summary(trips), partitions)
        except Exception as error:
            if any(marker in str(error) for marker in _CANCELLATION_MARKERS):
                raise
            _log.warning(
                "building %s failed: %s",
                ", ".join(map(str, partitions)),
                str(error)[:500],
            )
            mid = len(partitions) // 2
            return (
                self._build(partitions[:mid]) + self._build(partitions[mid:])
                if mid
                else list(partitions)
            )
        _log.info("built %d units, up to %s", len(partitions), partitions[-1])
        return []


def _group_months_by_dataset(partitions: Collection[DatasetMonth]) -> MonthsByDataset:
    return {
        dataset: {
            partition.month for partition in partitions if partition.dataset == dataset
        }
        for dataset in DATASETS
    }


def require_complete(statuses: dict[DatasetMonth, str]) -> None:
    """Raise if any partition failed, since an incomplete summary would silently produce wrong results."""
    if failed := sorted(
        str(partition) for partition, status in statuses.items() if status == FAILED
    ):
        raise IncompleteSummaryError(f"could not summarise {', '.join(failed)}")


def build_summary(
    spark: SparkSession,
    raw_dir: str,
    zones_dir: str,
    summary_dir: str,
    study: Study = Study(),
    months: DateRange | None = None,
    datasets: Collection[str] = DATASETS,
    by_route: bool = False,
) -> SummaryStore:
    """Refresh the summary store from the raw files. If a partition fails, the others are built before this raises."""
    ingest = Ingest.at(spark, raw_dir, zones_dir, summary_dir, study, by_route)
    require_complete(ingest.refresh(months, datasets))
    return ingest.store
