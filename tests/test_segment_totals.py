"""Tests that the segment totals behind the KPI tiles have a bounded row count and match the full summary's results."""

from datetime import datetime

from cordonlens.functions.labels import TIME_BLOCKS
from cordonlens.operators import opportunity
from cordonlens.operators.summary import as_summary, roll_up
from cordonlens.operators.trips import clean_trips, conform
from cordonlens.plans.dashboard import queries
from cordonlens.plans.inputs import Inputs
from cordonlens.runtime import create_literal_df, materialize
from cordonlens.sources import schemas
from tests.compare import assert_same_rows
from tests.made_up import QUICK_STUDY as STUDY
from tests.made_up import make_raw_df, make_rideshare_row


def test_kpi_tiles_materialize_at_segment_and_time_block_grain(
    spark, tiny_dir, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        queries,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    queries.kpi_tiles(spark, tiny_dir, STUDY)
    segment_count = (
        Inputs(spark, tiny_dir).zones.segments.select("segment_id").distinct().count()
    )
    assert materialized_dfs[0].select("pu_zone", "hour").distinct().count() <= (
        segment_count + 1
    ) * len(TIME_BLOCKS)


def test_segment_totals_preserve_economics_without_double_counting(spark):
    rideshare_rows = [
        make_rideshare_row(
            datetime(year, 3, 5, hour), pulocationid=zone, driver_pay=float(zone + hour)
        )
        for year in (2024, 2025)
        for hour in range(24)
        for zone in range(1, 10)
    ]
    conformed_df = conform(
        {schemas.RIDESHARE: make_raw_df(spark, schemas.RIDESHARE, rideshare_rows)},
        STUDY.limits,
    )
    summary_df = materialize(
        as_summary(
            clean_trips(
                conformed_df,
                create_literal_df(spark, [], schemas.ZONE_SETS_SCHEMA),
                STUDY.limits,
            )
        )
    )
    zone_segment_rows = [
        (1, 0),
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 0),
        (4, 1),
        (5, 1),
        (6, 1),
        (7, None),
        (None, 1),
    ]
    zone_segments_df = create_literal_df(
        spark, zone_segment_rows, schemas.ZONE_SEGMENTS_SCHEMA
    )
    segment_names_df = create_literal_df(
        spark, [(0, "Centre"), (1, "Edge")], schemas.SEGMENT_NAMES_SCHEMA
    )

    totals_df = materialize(
        opportunity.aggregate_segment_totals(
            summary_df, zone_segments_df, "trip_date", "company"
        )
    )
    assert totals_df.count() == 2 * 6 * len(TIME_BLOCKS)
    assert_same_rows(roll_up(totals_df, "trip_date"), roll_up(summary_df, "trip_date"))
    assert_same_rows(
        *(
            opportunity.compute_segment_economics(
                df, zone_segments_df, segment_names_df, STUDY
            )
            for df in (totals_df, summary_df)
        )
    )
