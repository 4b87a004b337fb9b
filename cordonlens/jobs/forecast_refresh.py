"""Incrementally update toll effect estimates: fit the no-toll model once, then score each newly published month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cordonlens.config import Study
from cordonlens.functions.dates import expand_to_full_months
from cordonlens.functions.numeric import percent_change
from cordonlens.models.forest import Forest
from cordonlens.operators import forecast
from cordonlens.operators.zones import with_control_flag, build_zone_dimension
from cordonlens.runtime import materialize
from cordonlens.sources.paths import Location
from cordonlens.sources.schemas import RIDESHARE
from cordonlens.sources.summary_store import SummaryStore
from cordonlens.sources.totals_table import TotalsTable
from cordonlens.sources.zone_tables import ZoneTables

MODEL_FILE = "no_toll_model.json"
_KEYS = {"month": "date", "grp": "string", "scored_in_run": "int"}
_MEASURES = {"days": "bigint", "actual": "bigint", "predicted": "double"}


def run(
    spark: SparkSession,
    summary_dir: str,
    zones_dir: str,
    model_dir: str,
    effects_dir: str,
    study: Study = Study(),
    run_number: int | None = None,
) -> dict[str, DataFrame]:
    """Score the post-toll months missing from `effects_dir` and return the full effects table.

    The first run fits and saves the model, and later runs only load it. An empty model file means there was no
    training data. Previously scored months are never updated. New months are tagged with `run_number`, which
    defaults to the number of runs that have written data.
    """
    zones = ZoneTables(spark, zones_dir)
    store = SummaryStore(spark, summary_dir)
    zone_dim_df = build_zone_dimension(zones.lookup, zones.sets, study)

    def build_features(summary_df: DataFrame) -> DataFrame:
        return forecast.build_daily_features(
            with_control_flag(summary_df, zone_dim_df), study
        )

    model_location = Location(spark, model_dir)
    if not (model_location / MODEL_FILE).exists():
        model = forecast.fit_before(
            materialize(build_features(store.read())), study, study.forecast_cutoff
        )
        model_location.create_file(MODEL_FILE, model.to_json() if model else "")

    effects_table = TotalsTable(spark, effects_dir, _KEYS, _MEASURES, ["month"])
    snapshot = effects_table.open_for_writing()
    available_months = {
        partition.month
        for partition in store.built_units()
        if partition.dataset == RIDESHARE
    }
    if unscored_months := [
        m
        for m in available_months
        if m >= study.toll_start.replace(day=1) and str(m) not in snapshot.sources
    ]:
        model_json = (model_location / MODEL_FILE).read_text()
        features_df = build_features(
            store.read(
                *(expand_to_full_months(month, month) for month in unscored_months)
            )
        )
        scored_df = features_df.where(F.col("trip_date") >= study.toll_start).select(
            F.trunc("trip_date", "month").alias("month"),
            "grp",
            F.lit(run_number or snapshot.number).alias("scored_in_run"),
            F.lit(1).alias("days"),
            F.col("trips").alias("actual"),
            forecast.predicted_trips(
                Forest.from_json(spark, model_json) if model_json else None
            ).alias("predicted"),
        )
        effects_table.add(
            scored_df,
            {str(month): 0 for month in unscored_months},
            [(month,) for month in unscored_months],
        )

    effect_cols = {
        "effect_trips": F.expr("actual - predicted"),
        "effect_pct": percent_change("actual", "predicted"),
    }
    return {"monthly_effects": effects_table.read().withColumns(effect_cols)}
