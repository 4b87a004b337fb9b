"""Categorical values used in the study and their display labels for reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rideshare platforms by licence number. All other licences map to OTHER_COMPANY.
PLATFORMS = {"HV0003": "Uber", "HV0005": "Lyft"}
TAXI_COMPANY = "Yellow"
OTHER_COMPANY = "Other"
NAMED_COMPANIES = (*PLATFORMS.values(), TAXI_COMPANY)

# Trip groups subject to the toll, and the control group's label in panel data.
TREATED_GROUPS = ("inside", "entering", "exiting")
CONTROL_GROUP = "control"

# Display names of the trip groups.
GROUP_TITLES = {
    "inside": "Inside the zone",
    "entering": "Entering the zone",
    "exiting": "Exiting the zone",
    "outside": "Outside the zone",
    "boundary": "Boundary (60th St)",
}

# Areas in ordinal encoding order. Unlisted areas share the next code.
AREAS = (
    "Toll zone",
    "Boundary",
    "Manhattan",
    "Brooklyn",
    "Queens",
    "Bronx",
    "Staten Island",
    "EWR",
)

# Time-of-day blocks: (start hour, analysis label, dashboard label).
TIME_BLOCKS = (
    (0, "1 Night (0-5)", "1 Night (12-6am)"),
    (6, "2 Morning (6-9)", "2 Morning (6-10am)"),
    (10, "3 Midday (10-15)", "3 Midday (10am-4pm)"),
    (16, "4 Evening (16-19)", "4 Evening (4-8pm)"),
    (20, "5 Late (20-23)", "5 Late (8pm-12am)"),
)
TIME_BLOCK_TITLES = {name: title for _, name, title in TIME_BLOCKS}


def map_values(column: str, mapping: Mapping, default: object = None) -> Column:
    """Map values by exact match, returning `default` for unmapped values and nulls."""
    lookup = F.create_map(*(F.lit(item) for entry in mapping.items() for item in entry))
    return F.coalesce(F.try_element_at(lookup, column), F.lit(default))


def ordinal_encode(column: str, levels: Sequence, default: int | None = None) -> Column:
    """Encode a value as its zero-based index in `levels`."""
    return map_values(
        column, {level: index for index, level in enumerate(levels)}, default
    )


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def time_block(hour_col: str) -> Column:
    """Return the label of the time block containing the hour."""
    when_clauses = " ".join(
        f"WHEN {hour_col} >= {start} THEN '{name}'"
        for start, name, _ in reversed(TIME_BLOCKS)
    )
    return F.expr(f"CASE {when_clauses} END")


def time_block_start_hour(hour_col: str) -> Column:
    """Return the start hour of the time block containing the hour."""
    when_clauses = " ".join(
        f"WHEN {hour_col} >= {start} THEN {start}"
        for start, _, _ in reversed(TIME_BLOCKS)
    )
    return F.expr(f"CASE {when_clauses} END")
