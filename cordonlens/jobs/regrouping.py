"""Backfill the full history with new zone sets, using the route-level summary instead of rereading raw trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cordonlens.jobs.ingest import IncompleteSummaryError
from cordonlens.operators.zones import with_trip_group
from cordonlens.sources.raw_trips import DatasetMonth
from cordonlens.sources.schemas import ROUTE_KEYS
from cordonlens.sources.summary_store import SummaryStore
from cordonlens.sources.zone_tables import ZoneTables


def run(
    spark: SparkSession, routes_dir: str, zones_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Write a new hourly summary using the zone sets in `zones_dir`, and report how trips moved between groups.

    The new summary records which raw files it covers, so incremental ingestion can resume from it.
    """
    route_store = SummaryStore(spark, routes_dir, ROUTE_KEYS)
    hourly_store = SummaryStore(spark, output_dir)
    zone_sets = ZoneTables(spark, zones_dir).sets

    def reassign_trip_groups(df: DataFrame) -> DataFrame:
        return with_trip_group(
            df.withColumnRenamed("trip_group", "old_group"), zone_sets
        )

    route_summary = route_store.read()
    hourly_store.fill_from(route_store, reassign_trip_groups)
    if mismatches := _count_trips_by_partition(
        route_summary
    ) ^ _count_trips_by_partition(hourly_store.read()):
        partitions = sorted(
            {str(DatasetMonth(dataset, month)) for dataset, month, _ in mismatches}
        )
        raise IncompleteSummaryError(
            f"regrouping changed the number of trips in {', '.join(partitions)}"
        )

    transitions = reassign_trip_groups(route_summary).groupBy(
        "month", "company", "old_group", F.col("trip_group").alias("new_group")
    )
    measures = {
        "trips": "trips",
        "tolled_trips": "tolled_trips",
        "toll_revenue": "sum_cbd_fee",
    }
    return {
        "group_moves": transitions.agg(
            *(F.sum(measure).alias(name) for name, measure in measures.items())
        )
    }


def _count_trips_by_partition(summary: DataFrame) -> set[tuple]:
    return set(
        map(tuple, summary.groupBy(*DatasetMonth._fields).sum("trips").collect())
    )
