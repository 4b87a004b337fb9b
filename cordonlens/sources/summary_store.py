"""Storage for the hourly summary, which all analyses read instead of raw trips."""

from collections.abc import Callable, Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cordonlens.config import DateRange
from cordonlens.sources.paths import MissingInputError
from cordonlens.sources.raw_trips import DatasetMonth
from cordonlens.sources.schemas import DATASETS, HOURLY_KEYS, MEASURES
from cordonlens.sources.totals_table import TotalsTable

_ON_TIME = "on-time"
_LATE = "late"
STREAM = "stream"


class SummaryStore:
    """Parquet summary table partitioned by dataset and month that tracks which raw files have been ingested.

    In addition to the measures, each row has a `late_trips` count of trips that arrived in a later month's file. A
    store is loaded from either monthly files or a stream; using both would double-count trips.
    """

    def __init__(
        self, spark: SparkSession, folder: str, keys: Mapping[str, str] = HOURLY_KEYS
    ):
        self.table = TotalsTable(
            spark,
            folder,
            keys,
            {**MEASURES, "late_trips": "bigint"},
            DatasetMonth._fields,
        )

    def read(self, *date_ranges: DateRange) -> DataFrame:
        """Read the full summary, or only the monthly partitions that overlap the given date ranges."""
        manifest = self.table.manifest()
        if not manifest.number:
            raise MissingInputError(
                f"there is no summary in {self.table.folder}; build it first"
            )
        if missing_keys := self.table.keys.keys() - set(manifest.keys):
            raise MissingInputError(
                f"the summary in {self.table.folder} was built without {', '.join(missing_keys)}"
            )
        partitions = [
            DatasetMonth(dataset, month)
            for span in date_ranges
            for month in span.months
            for dataset in DATASETS
        ]
        return self.table.read(partitions or None).drop("late_trips")

    def rows_with_late_trips(self) -> DataFrame:
        """Return rows containing late-arriving trips, with `merge_action` set to "updated" or "inserted"."""
        late_df = self.table.read().where("late_trips > 0")
        return late_df.selectExpr(
            "*", "if(late_trips < trips, 'updated', 'inserted') AS merge_action"
        )

    def built_units(self) -> set[DatasetMonth]:
        """Return the source files whose on-time trips have been ingested, including files with no valid trips."""
        return self._files(_ON_TIME)

    def merged_units(self) -> set[DatasetMonth]:
        """Return the source files whose late-arriving trips have been merged."""
        return self._files(_LATE)

    def stored_units(self) -> set[DatasetMonth]:
        """Return the partitions that were built from their source file or otherwise received rows."""
        values = (
            [part.partition("=")[2] for part in name.split("/")]
            for name in self.table.manifest().partitions
        )
        return self.built_units() | {
            DatasetMonth(dataset, date.fromisoformat(month))
            for dataset, month in values
        }

    def open_for_writing(self) -> None:
        """Create the store if it does not exist; otherwise verify that no stream has written to it."""
        if any(
            source.startswith(STREAM)
            for source in self.table.open_for_writing().sources
        ):
            raise ValueError(
                f"{self.table.folder} cannot be fed by both monthly files and a stream"
            )

    def add_units(self, df: DataFrame, files: Collection[DatasetMonth]) -> None:
        """Write the on-time trips from the given source files."""
        self.table.add(
            df.withColumn("late_trips", F.lit(0)),
            _file_sources(_ON_TIME, files),
            partitions=files,
        )

    def add_late_trips(self, df: DataFrame, files: Collection[DatasetMonth]) -> None:
        """Merge late-arriving trips from the given source files into their pickup-month partitions."""
        self.table.add(
            df.withColumn("late_trips", F.col("trips")), _file_sources(_LATE, files)
        )

    def fill_from(
        self, source_store: "SummaryStore", transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Populate this empty store with another store's transformed rows and copy its ingestion history."""
        if self.table.open_for_writing().sources:
            raise FileExistsError(f"{self.table.folder} holds a summary already")
        self.table.add(
            transform(source_store.table.read()), source_store.table.manifest().sources
        )

    def _files(self, kind: str) -> set[DatasetMonth]:
        entries = (
            name.split()[1:]
            for name in self.table.manifest().sources
            if name.startswith(kind)
        )
        return {
            DatasetMonth(dataset, date.fromisoformat(month))
            for dataset, month in entries
        }


def _file_sources(kind: str, files: Collection[DatasetMonth]) -> dict[str, int]:
    return {f"{kind} {file.dataset} {file.month}": 0 for file in files}
