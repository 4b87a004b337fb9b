"""Observed US federal holidays, computed directly from the date to avoid joining a calendar table."""

from calendar import FRIDAY, MONDAY, THURSDAY

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed-date holidays: (month, day, first effective year).
FIXED_HOLIDAYS = {
    "New Year's Day": (1, 1, 1),
    "Juneteenth": (6, 19, 2021),
    "Independence Day": (7, 4, 1),
    "Veterans Day": (11, 11, 1),
    "Christmas Day": (12, 25, 1),
}

# Fixed-weekday holidays: (month, earliest possible day of month, weekday).
FLOATING_HOLIDAYS = {
    "Martin Luther King Jr. Day": (1, 15, MONDAY),
    "Washington's Birthday": (2, 15, MONDAY),
    "Memorial Day": (5, 25, MONDAY),
    "Labor Day": (9, 1, MONDAY),
    "Columbus Day": (10, 8, MONDAY),
    "Thanksgiving Day": (11, 22, THURSDAY),
}

NEAR_HOLIDAY_DAYS = 2


def _is_holiday_sql(day: str) -> str:
    """Build the SQL holiday predicate. Saturday holidays are observed on Friday, and Sunday holidays on Monday."""

    def is_fixed_holiday_sql(date_expr: str) -> str:
        when_clauses = " ".join(
            f"WHEN {100 * m + d} THEN {year}" for m, d, year in FIXED_HOLIDAYS.values()
        )
        return f"CASE 100 * month({date_expr}) + day({date_expr}) {when_clauses} END <= year({date_expr})"

    conditions = [
        f"weekday({day}) <= {FRIDAY:d} AND {is_fixed_holiday_sql(day)}",
        f"weekday({day}) = {FRIDAY:d} AND {is_fixed_holiday_sql(f'{day} + 1')}",
        f"weekday({day}) = {MONDAY:d} AND {is_fixed_holiday_sql(f'{day} - 1')}",
        *(
            f"weekday({day}) = {weekday:d} AND month({day}) = {month} AND day({day}) BETWEEN {min_day} AND {min_day + 6}"
            for month, min_day, weekday in FLOATING_HOLIDAYS.values()
        ),
    ]
    return f"({' OR '.join(conditions)}) IS TRUE"


def is_holiday(column: str) -> Column:
    """Return whether a date is an observed holiday."""
    return F.expr(_is_holiday_sql(column))


def holiday_flags(column: str) -> dict[str, Column]:
    """Return 0/1 flags for observed holidays, dates on or near one, and December 20 through January 3."""
    near_holiday_sql = f"exists(sequence(-{NEAR_HOLIDAY_DAYS}, {NEAR_HOLIDAY_DAYS}), shift -> {_is_holiday_sql(f'date_add({column}, shift)')})"
    return {
        "is_holiday": is_holiday(column).cast("int"),
        "near_holiday": F.expr(f"int({near_holiday_sql})"),
        "holiday_season": F.expr(
            f"int(100 * month({column}) + day({column}) NOT BETWEEN 104 AND 1219)"
        ),
    }
