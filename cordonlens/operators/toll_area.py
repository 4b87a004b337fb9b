"""Infer the toll area from charges on trips that start and end in the same zone.

A toll on such a trip is attributable to that zone alone, so these charges can be used to validate the zone sets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cordonlens.config import Study
from cordonlens.functions.numeric import rounded_share
from cordonlens.functions.windows import global_row_number
from cordonlens.operators.zones import join_zones, build_zone_flags
from cordonlens.sources.schemas import FEE_COLUMN


def extract_same_zone_charges(raw_rideshare: DataFrame, study: Study) -> DataFrame:
    """Extract raw same-zone trips from the toll start date onward, with additive trip and tolled-trip counts."""
    return raw_rideshare.where(
        f"pulocationid = dolocationid AND to_date(pickup_datetime) >= DATE '{study.toll_start}'"
    ).selectExpr(
        "pulocationid AS zone_id",
        "trunc(to_date(pickup_datetime), 'month') AS month",
        "1L AS trips",
        f"if({FEE_COLUMN} > 0, 1L, 0L) AS tolled_trips",
    )


def _tolled_share() -> Column:
    return rounded_share("tolled_trips", "trips", decimals=3)


def _classify_zone(share: Column, study: Study) -> Column:
    is_tolled = share >= study.tolled_share
    is_boundary = share > study.boundary_share
    return (
        F.when(is_tolled, "tolled").when(is_boundary, "boundary").otherwise("neither")
    )


def compute_zone_toll_shares(
    charges: DataFrame, lookup: DataFrame, study: Study
) -> DataFrame:
    """Compute the tolled share (0 to 1) and inferred class for each zone in the lookup with enough same-zone trips."""
    counts = charges.groupBy("zone_id").agg(
        F.sum("trips").alias("trips"), F.sum("tolled_trips").alias("tolled_trips")
    )
    return join_zones(
        counts.where(F.col("trips") > study.min_same_zone_trips), lookup, "zone_id"
    ).select(
        "zone_id",
        "borough",
        "zone_name",
        "trips",
        _tolled_share().alias("pct_tolled"),
        _classify_zone(_tolled_share(), study).alias("zone_class"),
    )


def get_top_tolled_zones(shares: DataFrame, top_n: int = 80) -> DataFrame:
    """Return the `top_n` zones ranked by tolled share. Ties are broken by higher trip count, then lower zone ID."""
    sort_keys = [F.desc("pct_tolled"), F.desc("trips"), F.asc("zone_id")]
    top_zones = shares.drop("zone_class").orderBy(*sort_keys).limit(top_n)
    return top_zones.select(global_row_number(*sort_keys).alias("rank_no"), "*")


def infer_zone_sets(shares: DataFrame) -> DataFrame:
    """Return the tolled and boundary zones in the zone set schema that downstream jobs read."""
    return shares.where("zone_class != 'neither'").selectExpr(
        "zone_id AS locationid", "zone_class AS set_name"
    )


def compare_with_zone_sets(
    monthly_counts: DataFrame, zone_sets: DataFrame, study: Study
) -> DataFrame:
    """Compare the class inferred from charges with the listed class for each zone and month, and flag mismatches."""
    listed_class = F.expr(
        "CASE WHEN is_boundary THEN 'boundary' WHEN is_tolled THEN 'tolled' ELSE 'neither' END"
    )
    observed_class = _classify_zone(_tolled_share(), study)
    return join_zones(
        monthly_counts, build_zone_flags(zone_sets), "zone_id", "left"
    ).select(
        "zone_id",
        "month",
        "trips",
        "tolled_trips",
        observed_class.alias("observed_class"),
        listed_class.alias("listed_class"),
        (observed_class != listed_class).alias("differs"),
    )
