"""Reference tables for the city's zones."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cordonlens.sources import schemas
from cordonlens.sources.csv_files import read_leading_columns
from cordonlens.sources.paths import Location, MissingInputError


class ZoneTables:
    """Lazy reader for zone tables stored as `<name>.parquet` or `<name>.csv`. Only the tables a job uses must exist."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Location(spark, folder)

    @cached_property
    def lookup(self) -> DataFrame:
        """Borough and name of each zone."""
        return self._read("zone_lookup", schemas.ZONE_LOOKUP_SCHEMA)

    @cached_property
    def sets(self) -> DataFrame:
        """Tolled, boundary, island and airport zone sets. May contain duplicates."""
        return self._read("zone_sets", schemas.ZONE_SETS_SCHEMA)

    @cached_property
    def shapes(self) -> DataFrame:
        """Zone geometries as GeoJSON strings, with zero or more per zone."""
        return self._read("zone_shapes", schemas.ZONE_SHAPES_SCHEMA)

    @cached_property
    def segments(self) -> DataFrame:
        """Planner-defined mapping of zones to market segments."""
        return self._read("zone_segments", schemas.ZONE_SEGMENTS_SCHEMA)

    @cached_property
    def segment_names(self) -> DataFrame:
        """Display names of the market segments."""
        return self._read("segment_names", schemas.SEGMENT_NAMES_SCHEMA)

    def _read(self, name: str, schema: str) -> DataFrame:
        file_names = self._folder.glob(f"{name}.*")
        if f"{name}.parquet" in file_names:
            return self._spark.read.schema(schema).parquet(
                f"{self._folder}/{name}.parquet"
            )
        if f"{name}.csv" in file_names:
            return read_leading_columns(
                self._spark, f"{self._folder}/{name}.csv", schema
            )
        raise MissingInputError(
            f"{self._folder} holds neither {name}.parquet nor {name}.csv"
        )
