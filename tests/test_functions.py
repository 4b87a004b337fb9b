"""Tests for the shared column expressions and the study configuration."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pandas.tseries.holiday import USFederalHolidayCalendar
from pyspark.sql import functions as F

from cordonlens.config import DateRange, Study, apply_overrides
from cordonlens.functions import dates, labels, numeric, windows
from cordonlens.functions.holidays import holiday_flags
from cordonlens.runtime import create_literal_df
from tests.compare import as_pandas, values


def evaluate_expression(spark, inputs, data_type, expression) -> list:
    """Evaluate an expression with `inputs` as column `x` and return the results ordered by row index `n`."""
    df = create_literal_df(
        spark,
        [("a", n, x) for n, x in enumerate(inputs)],
        f"series string, n int, x {data_type}",
    )
    return values(df.withColumn("result", expression).orderBy("n"), "result")


def test_holiday_flags_match_federal_calendar(spark):
    days = pd.date_range("1990-01-01", "2060-12-31")
    observed_holidays = USFederalHolidayCalendar().holidays("1989-01-01", "2061-12-31")
    days_df = create_literal_df(spark, [(day,) for day in days.date], "day date")
    flags = as_pandas(days_df.withColumns(holiday_flags("day")).orderBy("day"))
    near_holiday = np.any(
        [
            (days + pd.Timedelta(days=offset)).isin(observed_holidays)
            for offset in range(-2, 3)
        ],
        axis=0,
    )
    assert (flags["is_holiday"] == days.isin(observed_holidays)).all()
    assert (flags["near_holiday"] == near_holiday).all()
    assert (
        flags["holiday_season"] == ((days + pd.Timedelta(days=12)).dayofyear <= 15)
    ).all()


def test_weeks_run_monday_to_sunday(spark):
    days = [date(2025, 1, 5), date(2025, 1, 6)]
    assert evaluate_expression(spark, days, "date", dates.week_start("x")) == [
        date(2024, 12, 30),
        date(2025, 1, 6),
    ]
    assert evaluate_expression(spark, days, "date", dates.week_end("x")) == [
        date(2025, 1, 5),
        date(2025, 1, 12),
    ]


@pytest.mark.parametrize(
    "label", ["2025-13", "2025-1", "25-01", "2025-01-01", "2025-01\n", "January", ""]
)
def test_parse_month_rejects_malformed_input(label):
    with pytest.raises(ValueError, match="YYYY-MM"):
        dates.parse_month(label)


def test_month_range_handles_year_boundary_and_leap_day():
    date_range = dates.month_range("2023-12", "2024-02")
    assert date_range == DateRange(date(2023, 12, 1), date(2024, 2, 29))
    assert (date_range.days, date_range.months) == (
        91,
        [date(2023, 12, 1), date(2024, 1, 1), date(2024, 2, 1)],
    )


def test_time_block_boundaries(spark):
    blocks = evaluate_expression(
        spark, [0, 5, 6, 9, 10, 15, 16, 19, 20, 23], "int", labels.time_block("x")
    )
    assert "".join(block[0] for block in blocks) == "1122334455"


def test_map_values_returns_default_for_unknown_labels(spark):
    assert evaluate_expression(
        spark, ["a", "A", None], "string", labels.map_values("x", {"a": 1}, default=9)
    ) == [1, 9, 9]


def test_round_half_even_matches_numpy_and_avoids_negative_zero(spark):
    inputs = [0.125, 0.375, 1.005, 2.675, -0.125, -0.001]
    results = evaluate_expression(
        spark, [*inputs, None], "double", numeric.round_half_even("x", 2)
    )
    assert results == [*np.round(inputs, 2), None]
    assert str(results[-2]) == "0.0"


def test_null_operands_and_division_by_zero_return_null(spark):
    assert evaluate_expression(
        spark, [4.0, 0.0, None], "double", numeric.percent_change(F.lit(5), "x")
    ) == [25.0, None, None]
    assert evaluate_expression(
        spark, [-1.0, 2.0, None], "double", numeric.clip(F.col("x"), 0.0)
    ) == [0.0, 2.0, None]


def test_centered_mean_requires_four_non_null_values(spark):
    rolling_mean = windows.centered_mean("x", "series", "n")
    assert evaluate_expression(spark, [1, 2, 4, 8, 16, 32], "int", rolling_mean) == [
        None,
        None,
        3.75,
        7.5,
        15.0,
        None,
    ]
    assert evaluate_expression(spark, [None, 2, 4, 8, 16], "int", rolling_mean) == [
        None,
        None,
        None,
        7.5,
        None,
    ]


def test_partial_overrides_preserve_other_defaults():
    overrides = {
        "toll_start": "2026-03-02",
        "zone_periods": {"after": {"last": "2025-06-30"}},
        "clustering": {"counts": [2, 3]},
        "loss_rates": {"mid": 0.04},
    }
    study = apply_overrides(Study(), overrides)
    assert study.toll_start == date(2026, 3, 2)
    assert study.zone_periods == (
        Study().zone_periods.before,
        DateRange(date(2025, 2, 1), date(2025, 6, 30)),
    )
    assert (study.clustering.counts, study.clustering.starts, study.loss_rates) == (
        (2, 3),
        20,
        (0.02, 0.04, 0.08),
    )


@pytest.mark.parametrize(
    "overrides",
    [
        {"tol_start": "2026-01-01"},
        {"history": {"last": "2000-01-01"}},
        {"demand_model": {"depth": 0}},
    ],
)
def test_invalid_overrides_are_rejected(overrides):
    with pytest.raises(ValueError):
        apply_overrides(Study(), overrides)
