"""Queries for the zone dimension and the toll area inferred from trip charges."""

from pyspark.sql import DataFrame, SparkSession

from cordonlens.operators import toll_area
from cordonlens.plans.inputs import STUDY, Inputs
from cordonlens.sources.schemas import RIDESHARE


def zone_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every zone in the lookup table with its tolled, boundary, island, airport, control and area attributes."""
    return Inputs(spark, data_dir).directory.where("in_lookup").drop("in_lookup")


def zone_toll_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tolled share of each zone's same-zone rideshare trips and classify the zone by that share."""
    inputs = Inputs(spark, data_dir)
    charges = toll_area.extract_same_zone_charges(inputs.raw.read(RIDESHARE), STUDY)
    return toll_area.compute_zone_toll_shares(charges, inputs.zones.lookup, STUDY)


def top_tolled_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 80 zones by tolled share of same-zone trips."""
    return toll_area.get_top_tolled_zones(zone_toll_shares(spark, data_dir))


def inferred_zone_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the tolled and boundary zone sets from trip charges."""
    return toll_area.infer_zone_sets(zone_toll_shares(spark, data_dir))
