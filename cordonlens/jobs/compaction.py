"""Compact the summary into plain Parquet files that can be read without the store's manifests."""

from pyspark.sql import DataFrame, SparkSession

from cordonlens.sources.paths import Location, NewFolder
from cordonlens.sources.raw_trips import DatasetMonth
from cordonlens.sources.schemas import HOURLY_KEYS, ROUTE_KEYS
from cordonlens.sources.summary_store import SummaryStore

PARTITION_FILE = "summary.parquet"


def run(
    spark: SparkSession, summary_dir: str, output_dir: str, by_route: bool = False
) -> DataFrame:
    """Write the store's current rows as `dataset=<name>/month=<date>/summary.parquet`, and read those files back.

    The source store is not modified. Files are staged next to `output_dir` and moved into place one at a time, so
    an interrupted run or a rerun never leaves a partition incomplete or duplicated. Partition size scales with the
    number of zones and hours, not trip volume.
    """
    summary_df = SummaryStore(
        spark, summary_dir, ROUTE_KEYS if by_route else HOURLY_KEYS
    ).read()
    output = Location(spark, output_dir)
    output.create_folder()
    with NewFolder(output.parent, "_staging-") as staging:
        sorted_df = summary_df.repartition(*DatasetMonth._fields).sortWithinPartitions(
            *DatasetMonth._fields, "trip_date", "hour"
        )
        sorted_df.write.option("maxRecordsPerFile", 0).parquet(
            str(staging), partitionBy=list(DatasetMonth._fields)
        )
        for part_file in staging.glob("*/*/part-*"):
            partition_dir = output / part_file.rpartition("/")[0]
            partition_dir.create_folder()
            (staging / part_file).move_to(partition_dir / PARTITION_FILE)
    return (
        spark.read.schema(summary_df.schema)
        .parquet(output_dir)
        .select(summary_df.columns)
    )
