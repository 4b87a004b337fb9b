"""Arithmetic helpers that return null, rather than an error or NaN, for null operands or division by zero."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Decimals = int | Mapping[str, int] | None
Rounding = Callable[[str, int], Column]


def percent_of(numerator: Column | str, denominator: Column | str) -> Column:
    return F.try_divide(numerator, denominator) * 100


def percent_change(new: Column | str, old: Column | str) -> Column:
    return (F.try_divide(new, old) - 1) * 100


def log_points_to_percent(log_points: Column | str) -> Column:
    """Convert a natural log difference to a percent change."""
    return F.expm1(log_points) * 100


def clip(
    value: Column, lower: Column | float, upper: Column | float = float("inf")
) -> Column:
    """Clip a value to the given bounds. Unlike `greatest` and `least`, this preserves nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0.0))


def rounded_share(numerator: str, denominator: str, decimals: int) -> Column:
    """Return the ratio of two counts rounded half up, using integer arithmetic to handle ties exactly."""
    scale = 10**decimals
    return F.expr(
        f"(({2 * scale} * {numerator} + {denominator}) DIV nullif(2 * {denominator}, 0)) / {scale}"
    )


def round_half_even(column: str, decimals: int) -> Column:
    """Round half to even after scaling, matching NumPy. Adding zero normalizes -0.0 to 0.0."""
    return F.expr(f"rint(`{column}` * 1e{decimals}) / 1e{decimals} + 0e0")


def round_half_away_from_zero(column: str, decimals: int) -> Column:
    """Round half away from zero after scaling, matching SQL engines."""
    return F.expr(f"round(`{column}` * 1e{decimals}) / 1e{decimals} + 0e0")


def round_columns(
    df: DataFrame, decimals: Decimals, round_fn: Rounding = round_half_even
) -> DataFrame:
    """Round the columns listed in `decimals`, or every double column if `decimals` is an integer."""
    if isinstance(decimals, int):
        decimals = {name: decimals for name, dtype in df.dtypes if dtype == "double"}
    if not decimals:
        return df
    return df.withColumns(
        {name: round_fn(name, places) for name, places in decimals.items()}
    )
