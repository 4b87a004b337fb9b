"""Edge-case tests for trip validation, classification and aggregation."""

from datetime import date, datetime, timedelta

import pytest

from cordonlens import Study, TripLimits
from cordonlens.operators import audits, toll_area
from cordonlens.operators.summary import as_summary, compute_kpis, roll_up
from cordonlens.operators.trips import (
    clean_trips,
    conform,
    late_trips,
    with_reject_reason,
)
from cordonlens.runtime import create_literal_df
from cordonlens.sources.schemas import RIDESHARE, TAXI, ZONE_LOOKUP_SCHEMA
from tests.compare import values
from tests.made_up import (
    NOON,
    make_taxi_row,
    make_raw_df,
    make_rideshare_row,
    zone_sets,
)

LIMITS = TripLimits()
JANUARY = date(2025, 1, 1)


def make_conformed_trips(spark, rows, dataset=RIDESHARE):
    return conform({dataset: make_raw_df(spark, dataset, rows)}, LIMITS)


def make_cleaned_trips(spark, rows, dataset=RIDESHARE):
    return clean_trips(
        make_conformed_trips(spark, rows, dataset), zone_sets(spark), LIMITS
    )


def test_validation_rules_at_boundary_values(spark):
    cases = [
        (make_rideshare_row(datetime(2025, 1, 1)), None),
        (make_rideshare_row(datetime(2025, 1, 31, 23, 59, 59, 999999)), None),
        (make_rideshare_row(datetime(2025, 1, 2), file_month=date(2025, 1, 20)), None),
        (make_rideshare_row(datetime(2025, 2, 1), file_month=JANUARY), "month"),
        (make_rideshare_row(datetime(2024, 1, 15), file_month=JANUARY), "month"),
        (make_rideshare_row(pickup_datetime=None), "month"),
        (make_rideshare_row(trip_miles=0.0), "distance"),
        (make_rideshare_row(trip_miles=100.0, trip_time=14000), "distance"),
        (make_rideshare_row(trip_miles=None), "distance"),
        (make_rideshare_row(trip_miles=float("nan")), "distance"),
        (make_rideshare_row(trip_miles=99.9, trip_time=14399), None),
        (make_rideshare_row(trip_time=0), "duration"),
        (make_rideshare_row(trip_time=14400), "duration"),
        (make_rideshare_row(trip_time=-(2**63)), "duration"),
        (make_rideshare_row(base_passenger_fare=0.0), "fare"),
        (make_rideshare_row(trip_miles=20.0, trip_time=900), "speed"),
        (make_rideshare_row(trip_miles=20.0, trip_time=901), None),
        (make_rideshare_row(pulocationid=264), "zone"),
        (make_rideshare_row(dolocationid=None), "zone"),
        (make_rideshare_row(pulocationid=263, dolocationid=-1), None),
        (
            make_rideshare_row(trip_miles=-1.0, trip_time=0, pulocationid=265),
            "distance",
        ),
    ]
    rows, reasons = zip(*cases)
    assert values(
        with_reject_reason(make_conformed_trips(spark, rows), LIMITS), "reason"
    ) == list(reasons)
    assert make_cleaned_trips(spark, rows).count() == reasons.count(None)


def test_assigns_trip_group_from_pickup_and_dropoff_zones(spark):
    expected = {
        (1, 2): "inside",
        (7, 1): "entering",
        (1, 7): "exiting",
        (7, 7): "outside",
        (3, 1): "boundary",
        (7, 3): "boundary",
        (1, 4): "boundary",
    }
    trips = make_cleaned_trips(
        spark,
        [make_rideshare_row(pulocationid=pu, dolocationid=do) for pu, do in expected],
    ).collect()
    assert len(trips) == len(expected)
    assert {(trip.pu_zone, trip.do_zone): trip.trip_group for trip in trips} == expected


def test_company_mapping_requires_exact_license_match(spark):
    license_nums = ["HV0003", "HV0005", "hv0003", " HV0003", "ＨＶ0003", "", None]
    trips_df = make_conformed_trips(
        spark, [make_rideshare_row(hvfhs_license_num=num) for num in license_nums]
    )
    assert values(trips_df, "company") == ["Uber", "Lyft"] + ["Other"] * 5


def test_trip_count_includes_trips_with_null_cost(spark):
    rows = [
        make_rideshare_row(),
        make_rideshare_row(airport_fee=None, cbd_congestion_fee=None),
        make_rideshare_row(tolls=None),
    ]
    assert values(make_conformed_trips(spark, rows), "rider_cost") == [
        27.75,
        26.25,
        None,
    ]
    kpis = compute_kpis(as_summary(make_cleaned_trips(spark, rows))).first()
    assert (kpis.trips, kpis.tolled_trips, kpis.avg_cost) == (3, 2, 18.0)


def test_wait_time_truncates_timestamps_to_seconds_and_is_null_out_of_range(spark):
    pickup = NOON + timedelta(seconds=0.1)
    wait_seconds = [-1, -0.5, 0, 0.2, 3599, 3599.2, 3600]
    rows = [
        make_rideshare_row(pickup, request_datetime=pickup - timedelta(seconds=wait))
        for wait in wait_seconds
    ]
    rows.append(make_rideshare_row(request_datetime=None))
    assert values(make_conformed_trips(spark, rows), "wait_seconds") == [
        None,
        None,
        0,
        1,
        3599,
        None,
        None,
        None,
    ]
    totals = roll_up(as_summary(make_cleaned_trips(spark, rows))).first()
    assert (totals.trips, totals.wait_trips, totals.sum_wait_seconds) == (8, 3, 3600.0)


def test_wait_trips_is_zero_for_rideshare_without_valid_waits_and_null_for_taxi(spark):
    rideshare = roll_up(
        as_summary(
            make_cleaned_trips(spark, [make_rideshare_row(request_datetime=None)])
        )
    ).first()
    taxi = roll_up(
        as_summary(make_cleaned_trips(spark, [make_taxi_row()], TAXI))
    ).first()
    assert (rideshare.wait_trips, rideshare.sum_wait_seconds) == (0, None)
    assert (taxi.wait_trips, taxi.sum_driver_pay, taxi.sum_rider_cost) == (
        None,
        None,
        15.0,
    )


@pytest.mark.parametrize(
    "pickup",
    [
        datetime(2025, 3, 9, 1, 55),
        datetime(2025, 3, 9, 2, 55),
        datetime(2025, 11, 2, 1, 55),
    ],
    ids=[
        "into the skipped hour",
        "out of the skipped hour",
        "out of the repeated hour",
    ],
)
def test_uses_wall_clock_time_across_dst_transitions(spark, pickup):
    trip = make_cleaned_trips(spark, [make_taxi_row(pickup)], TAXI).first()
    assert (trip.hour, trip.trip_seconds) == (pickup.hour, 600)


def test_late_arriving_trips_include_only_valid_trips_from_earlier_months_in_range(
    spark,
):
    march = date(2025, 3, 1)
    rows = [
        make_rideshare_row(file_month=march),
        make_rideshare_row(),
        make_rideshare_row(file_month=march, trip_miles=0.0),
        make_rideshare_row(datetime(2022, 12, 31), file_month=march),
        make_rideshare_row(datetime(2025, 4, 1), file_month=march),
    ]
    late_df = late_trips(
        make_conformed_trips(spark, rows),
        zone_sets(spark),
        LIMITS,
        since=date(2023, 1, 1),
    )
    assert values(late_df, "month") == [JANUARY]


def test_distinguishes_duplicates_from_originals_by_file_month(spark):
    february = date(2025, 2, 1)
    null_tip = {"tips": None}
    rows = (
        [make_rideshare_row(**null_tip)] * 3
        + [make_rideshare_row(file_month=february, **null_tip)] * 2
        + [make_rideshare_row(file_month=february)]
    )
    report_df = audits.count_duplicate_trips(
        make_raw_df(spark, RIDESHARE, rows), RIDESHARE
    ).orderBy("file_month")
    assert [tuple(row)[2:] for row in report_df.collect()] == [
        (3, 1, 2, 0, 3.0),
        (3, 1, 0, 2, 3.0),
    ]


def test_classifies_zones_by_toll_share_rounded_half_up(spark):
    counts = [
        (1, 2000, 100),
        (2, 2000, 101),
        (3, 2000, 1598),
        (4, 2000, 1599),
        (5, 100, 100),
        (6, 101, 0),
        (9, 200, 0),
    ]
    toll_counts_df = create_literal_df(
        spark, counts, "zone_id long, trips long, tolled_trips long"
    )
    lookup_df = create_literal_df(
        spark, [(zone, None, None) for zone in range(1, 7)], ZONE_LOOKUP_SCHEMA
    )
    shares = toll_area.compute_zone_toll_shares(
        toll_counts_df, lookup_df, Study()
    ).collect()
    assert {row.zone_id: (row.pct_tolled, row.zone_class) for row in shares} == {
        1: (0.05, "neither"),
        2: (0.051, "boundary"),
        3: (0.799, "boundary"),
        4: (0.8, "tolled"),
        6: (0.0, "neither"),
    }
