"""Opportunity sizing: platform margin at risk from longer wait times, by segment and time block.

Abandoned requests leave no trip record, so the share of trips lost per extra minute is an assumption. Every amount is
therefore computed for each of the study's three loss rates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cordonlens.config import LossRates, Study
from cordonlens.functions.labels import (
    TIME_BLOCK_TITLES,
    time_block_start_hour,
    map_values,
    time_block,
)
from cordonlens.functions.numeric import clip, percent_change, sum_or_zero
from cordonlens.functions.windows import global_row_number
from cordonlens.operators.segments import with_segment_name
from cordonlens.operators.summary import (
    filter_by_companies,
    compute_paired_kpis,
    roll_up,
)
from cordonlens.operators.zones import join_zones
from cordonlens.runtime import create_literal_df, union_all

_CELL_KEYS = ("segment_id", "segment_name", "time_block")


def aggregate_segment_totals(
    summary: DataFrame, zone_segments: DataFrame, *group_keys: str
) -> DataFrame:
    """Roll up the summary to the coarsest grain that retains `group_keys` and supports `compute_segment_economics`.

    The result must be used with the same `zone_segments`. Each segment is represented by its lowest zone ID, and each
    time block by its first hour. Every trip is counted once: zones without a segment get a null `pu_zone`, and a zone
    with multiple assignments is merged only with zones that have the same assignments.
    """
    segments_by_zone = zone_segments.groupBy("locationid").agg(
        F.expr("sort_array(collect_list(struct(segment_id))) AS segments")
    )
    representative_zones = segments_by_zone.select(
        "locationid",
        F.min("locationid").over(Window.partitionBy("segments")).alias("lowest_zone"),
    )
    joined_summary = join_zones(summary, representative_zones, how="left")
    return roll_up(
        joined_summary,
        *group_keys,
        F.expr("lowest_zone AS pu_zone"),
        time_block_start_hour("hour").alias("hour"),
    )


def compute_segment_economics(
    summary: DataFrame, zone_segments: DataFrame, segment_names: DataFrame, study: Study
) -> DataFrame:
    """Compute post-toll trips, wait time, margin and driver pay per segment and time block.

    Also includes the changes in trips and wait time from the pre-toll period.
    """
    segmented_summary = join_zones(
        filter_by_companies(summary, study.focal_company), zone_segments
    )
    segment_kpis = compute_paired_kpis(
        segmented_summary,
        study.zone_periods,
        "segment_id",
        time_block("hour").alias("time_block"),
    )
    return with_segment_name(segment_kpis, segment_names).select(
        *_CELL_KEYS,
        F.expr("trips_after AS trips_2025"),
        percent_change("trips_after", "trips_before").alias("trips_change_pct"),
        F.expr("wait_min_after AS wait_2025_min"),
        F.expr("wait_min_after - wait_min_before AS wait_change_min"),
        F.expr("margin_per_trip_after AS margin_per_trip"),
        F.expr("pay_hr_after AS driver_pay_per_hr"),
    )


def _trips_at_risk(study: Study) -> dict[str, Column]:
    """Return an expression per scenario for annualized trips lost to longer waits. Shorter waits count as no loss."""
    extra_minutes = clip(F.col("wait_change_min"), 0.0) * F.col("trips_2025")
    annual_extra_minutes = extra_minutes * 12 / len(study.zone_periods.after.months)
    return {
        scenario: annual_extra_minutes * rate
        for scenario, rate in study.loss_rates._asdict().items()
    }


def rank_opportunities(economics: DataFrame, study: Study) -> DataFrame:
    """Rank the (segment, time block) pairs with increased wait times by margin at risk in the middle scenario."""
    risk_cols = []
    for scenario, trips in _trips_at_risk(study).items():
        risk_cols.append((trips / 1e3).alias(f"at_risk_k_{scenario}"))
        risk_cols.append(
            (trips * F.col("margin_per_trip") / 1e6).alias(f"margin_m_{scenario}")
        )
    opportunities = economics.where("wait_change_min > 0").select("*", *risk_cols)
    opportunities = opportunities.withColumn(
        "trips_2025", F.col("trips_2025") / 1e3
    ).withColumnRenamed("trips_2025", "trips_2025_k")
    rank = global_row_number(
        F.desc_nulls_last("margin_m_mid"), "segment_id", "time_block"
    )
    return opportunities.select(rank.alias("rank_no"), "*")


def best_opportunities(ranked_opportunities: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` highest-ranked rows from `rank_opportunities`, with the middle scenario only."""
    return ranked_opportunities.where(F.col("rank_no") <= top_n).select(
        "rank_no",
        *_CELL_KEYS,
        "trips_2025_k",
        "wait_change_min",
        "margin_per_trip",
        "driver_pay_per_hr",
        "at_risk_k_mid",
        "margin_m_mid",
    )


def opportunity_totals(ranked_opportunities: DataFrame) -> DataFrame:
    """Sum the margin at risk per named segment and add a TOTAL row, even when the input is empty."""
    key_schema = "segment_name string, is_total boolean"
    margin_cols = [f"margin_m_{scenario}" for scenario in LossRates._fields]
    segment_and_total_rows = ranked_opportunities.where(
        "segment_name IS NOT NULL"
    ).selectExpr(
        "stack(2, segment_name, false, 'TOTAL', true) AS (segment_name, is_total)",
        *margin_cols,
    )
    with_default_total = union_all(
        [
            segment_and_total_rows,
            create_literal_df(
                ranked_opportunities.sparkSession, [("TOTAL", True)], key_schema
            ),
        ]
    )
    return with_default_total.groupBy("segment_name", "is_total").agg(
        *(sum_or_zero(name).alias(name) for name in margin_cols)
    )


def build_opportunity_grid(economics: DataFrame, study: Study) -> DataFrame:
    """Add the annual margin at risk in USD to every row and map time blocks to their dashboard display names."""
    margin = F.col("margin_per_trip")
    opportunity_cols = {
        f"opportunity_usd_{scenario}": trips * margin
        for scenario, trips in _trips_at_risk(study).items()
    }
    return economics.withColumns(
        {"time_block": map_values("time_block", TIME_BLOCK_TITLES), **opportunity_cols}
    )
