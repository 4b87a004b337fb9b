"""Toll study configuration: dates, thresholds and model hyperparameters."""

from collections.abc import Mapping
from dataclasses import dataclass, fields, is_dataclass
from datetime import date
from typing import Any, NamedTuple


@dataclass(frozen=True)
class DateRange:
    """A date range, inclusive of both endpoints."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the range ends on {self.last}, before it starts on {self.first}"
            )

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1

    @property
    def months(self) -> list[date]:
        """The first day of each month that overlaps the range."""
        start_index, end_index = (
            day.year * 12 + day.month - 1 for day in (self.first, self.last)
        )
        return [
            date(index // 12, index % 12 + 1, 1)
            for index in range(start_index, end_index + 1)
        ]


class MatchedPeriods(NamedTuple):
    """Pre- and post-toll periods covering the same season, to control for seasonality."""

    before: DateRange
    after: DateRange


class LossRates(NamedTuple):
    """Assumed rider abandonment rates per additional minute of wait time, for three scenarios."""

    low: float = 0.02
    mid: float = 0.05
    high: float = 0.08


@dataclass(frozen=True)
class TripLimits:
    """Exclusive upper bounds for trip validation. Zone IDs at or above `zone_id` are unknown or outside the city."""

    miles: float = 100
    seconds: int = 14400
    mph: float = 80
    zone_id: int = 264
    wait_seconds: int = 3600


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for a gradient-boosted tree model.

    Attributes:
        bins: Maximum bins per feature. Features with more distinct values are split only at quantile boundaries.
        partitions: Number of training data partitions. Like the seed, this affects which rows each tree samples.
    """

    trees: int
    depth: int
    rate: float
    row_share: float = 0.8
    column_share: float = 0.8
    seed: int = 42
    bins: int = 256
    partitions: int = 2

    def __post_init__(self) -> None:
        if self.trees < 1 or not 1 <= self.depth <= 8:
            raise ValueError("a model needs at least one tree and a depth from 1 to 8")
        if not all(
            0 < fraction <= 1
            for fraction in (self.rate, self.row_share, self.column_share)
        ):
            raise ValueError(
                "the rate and both sampling shares must be above 0 and at most 1"
            )
        if self.bins < 2 or self.partitions < 1:
            raise ValueError("a model needs at least two bins and one partition")


@dataclass(frozen=True)
class Clustering:
    """K-means settings: candidate values of k, seeded initializations per k, and the iteration limit."""

    counts: tuple[int, ...] = (3, 4, 5, 6, 7)
    starts: int = 20
    seed: int = 42
    max_passes: int = 1000

    def __post_init__(self) -> None:
        if not self.counts or min(self.counts) < 1 or self.starts < 1:
            raise ValueError(
                "clustering needs positive cluster counts and at least one start"
            )


@dataclass(frozen=True)
class Sampling:
    """Train/test split settings and optional sample sizes for zone-hour rows."""

    train_share: float = 0.8
    sample_rows: int = 600_000
    explain_rows: int = 4_000
    seed: int = 42


@dataclass(frozen=True)
class Study:
    """Top-level study configuration. The defaults assume a large city's full trip volume."""

    toll_start: date = date(2025, 1, 5)
    rideshare_toll: float = 1.50
    taxi_toll: float = 0.75
    focal_company: str = "Uber"
    control_borough: str = "Manhattan"
    limits: TripLimits = TripLimits()

    history: DateRange = DateRange(date(2023, 1, 1), date(2026, 7, 31))
    headline_periods: MatchedPeriods = MatchedPeriods(
        DateRange(date(2024, 2, 1), date(2024, 7, 31)),
        DateRange(date(2025, 2, 1), date(2025, 7, 31)),
    )
    zone_periods: MatchedPeriods = MatchedPeriods(
        DateRange(date(2024, 2, 1), date(2024, 12, 31)),
        DateRange(date(2025, 2, 1), date(2025, 12, 31)),
    )
    trend_weeks: DateRange = DateRange(date(2023, 1, 9), date(2026, 7, 26))
    dashboard_weeks: DateRange = DateRange(date(2023, 1, 2), date(2026, 7, 26))
    baseline_year: DateRange = DateRange(date(2024, 1, 1), date(2024, 12, 31))

    effect_window: DateRange = DateRange(date(2024, 1, 1), date(2025, 12, 31))
    event_window: DateRange = DateRange(date(2023, 1, 1), date(2025, 12, 31))
    event_base_month: date = date(2024, 11, 1)
    false_start_window: DateRange = DateRange(date(2023, 1, 1), date(2024, 12, 31))
    false_starts: DateRange = DateRange(date(2023, 7, 1), date(2024, 7, 1))
    interval_z: float = 1.96
    significance: float = 0.05

    forecast_cutoff: date = date(2025, 1, 1)
    forecast_placebo: DateRange = DateRange(date(2024, 7, 1), date(2024, 12, 31))
    forecast_model: Boosting = Boosting(trees=600, depth=4, rate=0.03)
    demand_model: Boosting = Boosting(trees=400, depth=6, rate=0.08, partitions=4)
    sampling: Sampling = Sampling()
    clustering: Clustering = Clustering()

    min_same_zone_trips: int = 100
    min_zone_trips: int = 20_000
    tolled_share: float = 0.8
    boundary_share: float = 0.05
    loss_rates: LossRates = LossRates()


def apply_overrides(default: Any, override: Any) -> Any:
    """Return a copy of a config with overrides from JSON-style data, parsing dates from ISO strings.

    Nested configs take nested mappings with only the fields to change: `{"forecast_model": {"trees": 200}}`.
    """
    names = (
        [field.name for field in fields(default)]
        if is_dataclass(default)
        else getattr(default, "_fields", None)
    )
    if names:
        if not isinstance(override, Mapping) or not set(override) <= set(names):
            raise ValueError(
                f"{type(default).__name__} takes the settings {', '.join(names)}; got {override!r}"
            )
        current = {name: getattr(default, name) for name in names}
        return type(default)(
            **current
            | {
                name: apply_overrides(current[name], value)
                for name, value in override.items()
            }
        )
    if isinstance(default, date):
        return date.fromisoformat(override)
    return tuple(override) if isinstance(default, tuple) else override
