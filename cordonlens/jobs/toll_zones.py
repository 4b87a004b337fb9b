"""Infer draft zone sets from the tolls charged on trips. This runs before the ingest, which depends on them."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from cordonlens.config import Study
from cordonlens.jobs import reports
from cordonlens.operators import audits, toll_area
from cordonlens.runtime import create_literal_df, materialize
from cordonlens.sources import schemas
from cordonlens.sources.csv_files import read_leading_columns
from cordonlens.sources.raw_trips import open_raw_trips


def run(
    spark: SparkSession,
    raw_dir: str,
    lookup_csv: str,
    output_dir: str,
    study: Study = Study(),
    other_sets: Mapping[str, Collection[int]] | None = None,
) -> dict[str, DataFrame]:
    """Write `zone_sets.csv` with the tolled and boundary zones.

    Charges say nothing about islands and airports; `other_sets` adds those lists by name.
    """
    raw = open_raw_trips(spark, raw_dir)
    trips = raw.read(schemas.RIDESHARE)
    lookup = read_leading_columns(spark, lookup_csv, schemas.ZONE_LOOKUP_SCHEMA)
    shares = materialize(
        toll_area.compute_zone_toll_shares(
            toll_area.extract_same_zone_charges(trips, study), lookup, study
        )
    )

    extra_rows = [
        (zone, name) for name, zones in (other_sets or {}).items() for zone in zones
    ]
    zone_sets = toll_area.infer_zone_sets(shares).union(
        create_literal_df(spark, extra_rows, schemas.ZONE_SETS_SCHEMA)
    )
    reports.ZONE_SETS.write(zone_sets, output_dir)
    return {
        "raw_columns": create_literal_df(
            spark, raw.stored_columns(schemas.RIDESHARE), "name string, type string"
        ),
        "raw_toll_totals": audits.raw_toll_totals(trips),
        "zone_toll_shares": shares,
        "top_tolled_zones": toll_area.get_top_tolled_zones(shares),
    }
