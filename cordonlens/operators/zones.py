"""Build the zone dimension and enrich trips with zone attributes.

Zone tables are deduplicated to one row per zone before any join, so duplicate entries never cause join fan-out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cordonlens.config import Study
from cordonlens.functions.labels import AREAS
from cordonlens.runtime import broadcast_if_small, union_all

ZONE_SET_NAMES = ("tolled", "boundary", "island", "airport")


def _zone_flag_columns() -> list:
    return [
        F.expr(f"bool_or(set_name <=> '{name}') AS is_{name}")
        for name in ZONE_SET_NAMES
    ]


def build_zone_flags(zone_sets: DataFrame) -> DataFrame:
    """Return one row per zone in `zone_sets`, with a membership flag such as `is_tolled` for each set."""
    return zone_sets.groupBy("locationid").agg(*_zone_flag_columns())


def build_zone_dimension(
    lookup: DataFrame, zone_sets: DataFrame, study: Study
) -> DataFrame:
    """Return one row per zone in the lookup or any zone set, with its names, flags and area.

    Control zones are the remaining untolled zones in the toll area's borough. The two tables are merged with a union
    and a single aggregation because the optimizer would overestimate the size of a full outer join.
    """
    combined = union_all(
        [
            lookup.selectExpr("*", "true AS in_lookup"),
            zone_sets.selectExpr("*", "false AS in_lookup"),
        ]
    )
    attribute_aggs = (
        F.expr(f"max({name}) AS {name}")
        for name in ("in_lookup", "borough", "zone_name")
    )
    in_control_borough = F.col("borough").eqNullSafe(study.control_borough)
    when_clauses = " ".join(
        f"WHEN '{area}' THEN {code}" for code, area in enumerate(AREAS)
    )
    return (
        combined.groupBy("locationid")
        .agg(*attribute_aggs, *_zone_flag_columns())
        .withColumn(
            "is_control",
            in_control_borough & F.expr("NOT (is_tolled OR is_boundary OR is_island)"),
        )
        .selectExpr(
            "*",
            "if(is_tolled, 'Toll zone', if(is_boundary, 'Boundary', borough)) AS area",
        )
        .selectExpr("*", f"CASE area {when_clauses} ELSE {len(AREAS)} END AS area_code")
    )


def join_zones(
    df: DataFrame, zones: DataFrame, join_key: str = "pu_zone", how: str = "inner"
) -> DataFrame:
    """Join `df` to a zone table, matching `join_key` to `locationid`.

    The zone table is broadcast if small, which avoids data skew from high-volume zones.
    """
    return df.join(
        broadcast_if_small(zones).withColumnRenamed("locationid", join_key),
        join_key,
        how,
    )


def with_trip_group(trips: DataFrame, zone_sets: DataFrame) -> DataFrame:
    """Add `trip_group`, which classifies the route from `pu_zone` to `do_zone` relative to the toll area.

    Boundary zones lie partly inside the toll area. Trips that start or end in one may or may not owe the toll, so
    they form a separate group.
    """
    flags = broadcast_if_small(build_zone_flags(zone_sets))
    for prefix in ("pu", "do"):
        endpoint_flags = flags.selectExpr(
            f"locationid AS {prefix}_zone",
            f"is_tolled AS {prefix}_in",
            f"is_boundary AS {prefix}_edge",
        )
        trips = trips.join(endpoint_flags, f"{prefix}_zone", "left")
    return trips.selectExpr(
        "* EXCEPT (pu_in, pu_edge, do_in, do_edge)",
        """CASE WHEN pu_edge OR do_edge THEN 'boundary'
                WHEN pu_in THEN if(do_in, 'inside', 'exiting')
                ELSE if(do_in, 'entering', 'outside') END AS trip_group""",
    )


def with_control_flag(summary: DataFrame, zone_dim: DataFrame) -> DataFrame:
    """Add `in_control`, which flags rows whose trips start in a control zone and stay outside the toll area."""
    control_zones = zone_dim.where("is_control").selectExpr("locationid", "is_control")
    return join_zones(summary, control_zones, how="left").selectExpr(
        "* EXCEPT (is_control)",
        "is_control IS NOT NULL AND trip_group = 'outside' AS in_control",
    )
