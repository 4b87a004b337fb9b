"""Margin-at-risk queries over the planner-defined segments."""

from pyspark.sql import DataFrame, SparkSession

from cordonlens.jobs import positioning
from cordonlens.operators import opportunity
from cordonlens.plans.inputs import STUDY, Inputs
from cordonlens.runtime import new_scratch_path
from cordonlens.sources.schemas import RIDESHARE


def segment_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trips, wait times, margin and driver pay, and their changes, per segment and time of day."""
    inputs = Inputs(spark, data_dir)
    return opportunity.compute_segment_economics(
        inputs.summary(RIDESHARE),
        inputs.zones.segments,
        inputs.zones.segment_names,
        STUDY,
    )


def _rank_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    return opportunity.rank_opportunities(segment_economics(spark, data_dir), STUDY)


def best_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten (segment, time of day) pairs by margin at risk."""
    return opportunity.best_opportunities(_rank_opportunities(spark, data_dir))


def opportunity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate annual margin at risk per segment and overall, for each loss rate."""
    return opportunity.opportunity_totals(_rank_opportunities(spark, data_dir))


def opportunity_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annual margin at risk from longer wait times for every segment and time of day."""
    return opportunity.build_opportunity_grid(segment_economics(spark, data_dir), STUDY)


def run_positioning_opportunity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the margin-at-risk model and rank the (segment, time of day) pairs whose wait times increased."""
    inputs = Inputs(spark, data_dir)
    job_dirs = inputs.store_summary(RIDESHARE), new_scratch_path(spark, "results")
    tables = positioning.run(
        spark, *job_dirs, inputs.zones.segments, inputs.zones.segment_names, STUDY
    )
    return tables["positioning_opportunity"]
