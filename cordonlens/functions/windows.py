"""Window expressions for aggregated series, where partition size is bounded by the number of dates or zones."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from cordonlens.functions.numeric import percent_of


def index_to_baseline(value_col: str, series_col: str, in_baseline: Column) -> Column:
    """Express a value as a percentage of its series' mean over the baseline rows."""
    return percent_of(
        value_col,
        F.avg(F.when(in_baseline, F.col(value_col))).over(
            Window.partitionBy(series_col)
        ),
    )


def value_of_peer(value_col: str, period_col: str, is_peer: Column) -> Column:
    """Return the value from the single row matching `is_peer` in the same period, or null if none matches."""
    return F.max(F.when(is_peer, F.col(value_col))).over(Window.partitionBy(period_col))


def centered_mean(
    value_col: str, series_col: str, order_col: str, window_size: int = 4
) -> Column:
    """Return a centered moving average, or null if any value is missing. Even windows have one extra preceding row."""
    window = (
        Window.partitionBy(series_col)
        .orderBy(order_col)
        .rowsBetween(-(window_size // 2), (window_size - 1) // 2)
    )
    return F.when(
        F.count(value_col).over(window) == window_size, F.avg(value_col).over(window)
    )


def share_of_group(value_col: str, *group_cols: str) -> Column:
    """Express a value as a percentage of its group total."""
    return percent_of(value_col, F.sum(value_col).over(Window.partitionBy(*group_cols)))


def log_relative_to_mean(value_col: str, *group_cols: str) -> Column:
    """Return the natural log of the ratio of a value to its group mean."""
    return F.log(
        F.try_divide(value_col, F.avg(value_col).over(Window.partitionBy(*group_cols)))
    )


def global_row_number(*order_cols: Column | str) -> Column:
    """Number all rows starting at 1. This moves the data to a single partition, so aggregate or limit first."""
    return F.row_number().over(Window.orderBy(*order_cols))
