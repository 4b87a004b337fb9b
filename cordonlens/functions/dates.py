"""Date and wall-clock timestamp helpers, all independent of the session time zone."""

import calendar
import re
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cordonlens.config import DateRange


def parse_month(label: str) -> date:
    """Parse a YYYY-MM string into the first day of that month."""
    if not re.fullmatch(r"[1-9][0-9]{3}-(0[1-9]|1[0-2])", label):
        raise ValueError(f"expected a month as YYYY-MM, got {label!r}")
    return date.fromisoformat(f"{label}-01")


def expand_to_full_months(start: date, end: date) -> DateRange:
    """Return the range from the first day of `start`'s month to the last day of `end`'s month."""
    return DateRange(
        start.replace(day=1),
        end.replace(day=calendar.monthrange(end.year, end.month)[1]),
    )


def month_range(start_month: str, end_month: str | None = None) -> DateRange:
    """Return the date range covering one month or an inclusive range of months, given as YYYY-MM."""
    return expand_to_full_months(
        parse_month(start_month), parse_month(end_month or start_month)
    )


def within(column: str, *ranges: DateRange) -> Column:
    """Return whether a date falls within any of the ranges."""
    return F.expr(
        " OR ".join(
            f"{column} BETWEEN DATE '{period.first}' AND DATE '{period.last}'"
            for period in ranges
        )
    )


def seconds_between_sql(start: str, end: str) -> str:
    """Build SQL for the seconds between two wall-clock timestamps, each truncated to whole seconds first.

    `timestampdiff` and `date_trunc` use the session time zone and are off by an hour at DST transitions.
    Subtraction avoids this, and using year 1 as the origin makes the cast round down for any realistic timestamp.
    """
    origin = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
    return f"(CAST({end} - {origin} AS BIGINT) - CAST({start} - {origin} AS BIGINT))"


def month_label(column: str) -> Column:
    """Format a date as YYYY-MM."""
    return F.date_format(column, "yyyy-MM")


def week_start(column: str) -> Column:
    """Return the Monday of the date's ISO week."""
    return F.trunc(column, "week")


def week_end(column: str) -> Column:
    """Return the Sunday of the date's ISO week."""
    return F.date_add(week_start(column), 6)


def days_since(column: str, origin: date) -> Column:
    return F.datediff(column, F.lit(origin))


def is_weekend(column: str) -> Column:
    return F.weekday(column) >= 5


def calendar_parts(column: str) -> dict[str, Column]:
    """Extract the day of week (Monday is 0), month, day of year and ISO week from a date."""
    return {
        "dow": F.weekday(column),
        "month": F.month(column),
        "doy": F.dayofyear(column),
        "week": F.weekofyear(column),
    }


def date_spine(
    df: DataFrame, column: str, step_days: int = 1, trim: int = 0
) -> DataFrame:
    """Generate dates `step_days` apart from the column's min to its max, dropping `trim` dates from each end."""
    trim_days = trim * step_days
    return (
        df.selectExpr(
            f"unix_date(min({column})) + {trim_days} AS first",
            f"unix_date(max({column})) - {trim_days} AS last",
        )
        .where("first <= last")
        .selectExpr(f"explode(sequence(first, last, {step_days})) AS day")
        .selectExpr(f"date_from_unix_date(day) AS {column}")
    )
