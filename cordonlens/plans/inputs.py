"""Shared inputs for the predefined queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cordonlens.config import DateRange, Study
from cordonlens.jobs.ingest import build_summary
from cordonlens.operators.segments import zone_changes
from cordonlens.operators.summary import as_summary
from cordonlens.operators.trips import clean_trips, conform
from cordonlens.operators.zones import with_control_flag, build_zone_dimension
from cordonlens.runtime import new_scratch_path
from cordonlens.sources.raw_trips import RawTrips, open_raw_trips
from cordonlens.sources.schemas import DATASETS, RIDESHARE
from cordonlens.sources.zone_tables import ZoneTables

# Default study config, with volume thresholds low enough for a sample of a city's trips.
STUDY = Study(min_same_zone_trips=1, min_zone_trips=10)


class Inputs:
    """Loader for the raw trips and zone tables in a directory. Methods that take datasets default to both."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir
        self.zones = ZoneTables(spark, data_dir)

    @cached_property
    def raw(self) -> RawTrips:
        return open_raw_trips(self._spark, self._data_dir)

    @cached_property
    def directory(self) -> DataFrame:
        return build_zone_dimension(self.zones.lookup, self.zones.sets, STUDY)

    def trips(self, *datasets: str) -> DataFrame:
        raw_by_dataset = {
            dataset: self.raw.read(dataset) for dataset in datasets or DATASETS
        }
        return clean_trips(
            conform(raw_by_dataset, STUDY.limits), self.zones.sets, STUDY.limits
        )

    def summary(self, *datasets: str) -> DataFrame:
        """Return trip-level rows in summary form, so a query can aggregate directly to its own grain."""
        return as_summary(self.trips(*datasets))

    def summary_with_control(self, *datasets: str) -> DataFrame:
        return with_control_flag(self.summary(*datasets), self.directory)

    def zone_changes(self) -> DataFrame:
        return zone_changes(self.summary(RIDESHARE), self.directory, STUDY)

    def store_summary(self, *datasets: str, months: DateRange | None = None) -> str:
        """Write the hourly summary, optionally limited to `months`, to a scratch directory and return its path."""
        summary_dir = new_scratch_path(self._spark, "summary")
        build_summary(
            self._spark,
            self._data_dir,
            self._data_dir,
            summary_dir,
            STUDY,
            months,
            datasets or DATASETS,
        )
        return summary_dir
