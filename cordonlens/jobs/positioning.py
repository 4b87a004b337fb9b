"""Rank segments and time blocks by the annual margin that additional vehicle supply could retain."""

from pyspark.sql import DataFrame, SparkSession

from cordonlens.config import Study
from cordonlens.jobs import reports
from cordonlens.operators import opportunity
from cordonlens.runtime import materialize
from cordonlens.sources.summary_store import SummaryStore


def run(
    spark: SparkSession,
    summary_dir: str,
    results_dir: str,
    grouping: DataFrame,
    segment_names: DataFrame,
    study: Study = Study(),
) -> dict[str, DataFrame]:
    """Write the ranked (segment, time block) pairs for a zone grouping, using the study's loss rates."""
    summary = SummaryStore(spark, summary_dir).read(*study.zone_periods)
    economics = opportunity.compute_segment_economics(
        summary, grouping, segment_names, study
    )
    ranked = materialize(opportunity.rank_opportunities(economics, study))
    reports.POSITIONING_OPPORTUNITY.write(ranked, results_dir)
    return {
        "positioning_opportunity": ranked,
        "best_opportunities": opportunity.best_opportunities(ranked),
        "opportunity_totals": opportunity.opportunity_totals(ranked),
    }
