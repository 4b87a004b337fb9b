"""Quarantine raw trips that fail validation, so that every rejected row can be audited."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cordonlens.config import Study
from cordonlens.operators.trips import (
    conform,
    passes_all_rules,
    validity_rules,
    with_reject_reason,
)
from cordonlens.runtime import materialize, union_all
from cordonlens.sources.raw_trips import open_raw_trips
from cordonlens.sources.schemas import DATASETS


def run(
    spark: SparkSession, raw_dir: str, quarantine_dir: str, study: Study = Study()
) -> dict[str, DataFrame]:
    """Write rejected rows to Parquet with the full raw record and reject reason. `quarantine_dir` must not exist yet.

    The written row counts are then reconciled with the input, and the job fails on a mismatch for any file.
    """
    raw = open_raw_trips(spark, raw_dir)
    trips = conform(
        {dataset: raw.read(dataset) for dataset in DATASETS},
        study.limits,
        keep_raw=True,
    )
    rejected = with_reject_reason(trips, study.limits).where("reason IS NOT NULL")
    rejected = rejected.selectExpr(
        "dataset",
        "file_month",
        "pickup",
        "pu_zone",
        "do_zone",
        "miles",
        "trip_seconds",
        "base_fare",
        "reason",
        "raw",
    )
    rejected.hint("rebalance").write.parquet(quarantine_dir)
    quarantined = spark.read.schema(rejected.schema).parquet(quarantine_dir)

    is_valid = passes_all_rules(validity_rules(study.limits))
    input_flags = trips.select(
        "dataset", "file_month", F.lit(True).alias("is_raw"), is_valid.alias("is_kept")
    )
    row_counts = materialize(
        union_all(
            [
                input_flags,
                quarantined.selectExpr("dataset", "file_month", "true AS is_dropped"),
            ]
        )
        .groupBy("dataset", "file_month")
        .agg(
            *(
                F.expr(f"count_if(is_{kind}) AS {kind}_rows")
                for kind in ("raw", "kept", "dropped")
            )
        )
    )
    if mismatch := row_counts.where("raw_rows != kept_rows + dropped_rows").first():
        raise RuntimeError(
            f"kept and dropped rows do not add up to the input: {mismatch.asDict()}"
        )
    return {"quarantined_trips": quarantined, "quarantine_balance": row_counts}
