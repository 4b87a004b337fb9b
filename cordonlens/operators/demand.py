"""Hourly demand model for pickup zones, with SHAP feature attribution.

The label is a zone-hour's trip count relative to the zone's average, so the model has to learn temporal patterns
rather than rely on differences in zone volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cordonlens.config import Sampling, Study
from cordonlens.functions.dates import is_weekend
from cordonlens.functions.holidays import is_holiday
from cordonlens.functions.labels import AREAS, indicator
from cordonlens.functions.windows import log_relative_to_mean, global_row_number
from cordonlens.models.boosting import fit_forest_cached
from cordonlens.models.sampling import RandomOrder
from cordonlens.operators.summary import filter_by_companies, compute_paired_kpis
from cordonlens.operators.zones import join_zones
from cordonlens.runtime import materialize, repartition_by_cores

ZONE_HOUR_KEYS = ("locationid", "trip_date", "hour_of_day")
FEATURES = (
    "hour_of_day",
    "weekday",
    "is_weekend",
    "month",
    "is_holiday",
    "toll_zone",
    "airport",
    "borough",
    "cluster",
    "avg_trip_miles",
)


def build_zone_hour_features(
    summary: DataFrame, zone_lookup: DataFrame, zone_segments: DataFrame, study: Study
) -> DataFrame:
    """Build the `FEATURES` and label `y` for each post-toll zone-hour with trips, for zones assigned to a segment.

    A zone's average trip distance comes from the pre-toll period, and zones without pre-toll trips are dropped. Both
    periods are aggregated in a single pass, with the pre-toll period reduced to one row per zone with a null date.
    """
    hourly_kpis = compute_paired_kpis(
        filter_by_companies(summary, study.focal_company),
        study.zone_periods,
        F.expr("pu_zone AS locationid"),
        F.expr("if(is_after, trip_date, NULL) AS trip_date"),
        F.expr("if(is_after, hour, NULL) AS hour_of_day"),
    )
    panel = (
        repartition_by_cores(hourly_kpis, "locationid")
        .select(
            *ZONE_HOUR_KEYS,
            F.col("trips_after").alias("trips"),
            log_relative_to_mean("trips_after", "locationid").alias("y"),
            F.max("avg_miles_before")
            .over(Window.partitionBy("locationid"))
            .alias("avg_trip_miles"),
        )
        .where("trips IS NOT NULL AND avg_trip_miles IS NOT NULL")
    )
    return join_zones(
        join_zones(panel, zone_segments, "locationid"),
        zone_lookup,
        "locationid",
        "left",
    ).select(
        *ZONE_HOUR_KEYS,
        "trips",
        "y",
        F.weekday("trip_date").alias("weekday"),
        indicator(is_weekend("trip_date")).alias("is_weekend"),
        F.month("trip_date").alias("month"),
        indicator(is_holiday("trip_date")).alias("is_holiday"),
        indicator(F.col("is_tolled")).alias("toll_zone"),
        indicator(F.col("is_airport")).alias("airport"),
        F.expr(f"coalesce(area_code, {len(AREAS)}) AS borough"),
        F.col("segment_id").alias("cluster"),
        "avg_trip_miles",
    )


def sample_and_split(features: DataFrame, sampling: Sampling) -> DataFrame:
    """Draw an exact-size uniform sample of zone-hours and split it into train and test sets.

    `subset` holds the split, and `to_explain` flags the test rows selected for SHAP explanations.
    """
    zone_hours = materialize(features)
    random_order = RandomOrder(zone_hours, ZONE_HOUR_KEYS, sampling.seed)
    sample_size = min(sampling.sample_rows, len(random_order))
    train_size = round(sampling.train_share * sample_size)
    is_training = random_order.among_first(train_size)
    return zone_hours.where(random_order.among_first(sample_size)).withColumns(
        {
            "subset": F.when(is_training, "train").otherwise("test"),
            "to_explain": ~is_training
            & random_order.among_first(train_size + sampling.explain_rows),
        }
    )


class DemandModel:
    """Boosted trees trained on a seeded random split of all zone-hours, with the rest held out as the "test" `subset`.

    To use a sample instead, pass the output of `sample_and_split`; its train/test split is preserved.
    """

    def __init__(self, features: DataFrame, study: Study):
        # Sort identical feature vectors together so each batch computes their SHAP values only once. Partition on
        # deterministic keys: a retried task may compute an average trip distance that differs in its last digit.
        zone_hours = materialize(
            repartition_by_cores(
                features, "locationid", "hour_of_day"
            ).sortWithinPartitions(F.hash(*FEATURES))
        )
        random_order = RandomOrder(zone_hours, ZONE_HOUR_KEYS, study.sampling.seed)
        is_training = random_order.among_first(
            round(study.sampling.train_share * len(random_order))
        )
        self._rows = zone_hours.withColumn(
            "subset", F.when(is_training, "train").otherwise("test")
        )
        self.forest = fit_forest_cached(
            zone_hours.where(is_training), FEATURES, "y", study.demand_model
        )

    def scores(self) -> DataFrame:
        """Return every zone-hour with its `subset` and `prediction`."""
        return self._rows.withColumn(
            "prediction",
            self.forest.prediction() if self.forest else F.expr("double(NULL)"),
        )

    def explanations(self) -> DataFrame:
        """Return `scores` with `base_value` and one `shap_<feature>` column per feature, summing to the prediction."""
        if self.forest:
            base_value = F.lit(self.forest.base_value)
            shap_values = self.forest.shapley_values()
        else:
            base_value = F.expr("double(NULL)")
            shap_values = F.expr("CAST(NULL AS array<double>)")
        shap_exprs = (
            f"shap[{index}] AS shap_{name}" for index, name in enumerate(FEATURES)
        )
        return (
            self.scores()
            .withColumns({"base_value": base_value, "shap": shap_values})
            .selectExpr("* EXCEPT (shap)", *shap_exprs)
        )


def build_fit_report(scores: DataFrame) -> DataFrame:
    """Compute R-squared, the fraction of demand variance explained by the model, for each subset."""
    return (
        scores.groupBy("subset")
        .agg(
            F.expr("count(*) AS zone_hours"),
            F.expr("sum(pow(y - prediction, 2)) AS sse"),
            F.expr("if(min(y) = max(y), 0, count(*) * var_pop(y)) AS sst"),
        )
        .withColumn("r_squared", 1 - F.try_divide("sse", "sst"))
    )


def compute_feature_importance(explanations: DataFrame) -> DataFrame:
    """Rank features by mean absolute SHAP value."""
    importance_exprs = (F.expr(f"avg(abs(shap_{name})) AS {name}") for name in FEATURES)
    return (
        explanations.agg(F.count("*").alias("rows_explained"), *importance_exprs)
        .where("rows_explained > 0")
        .unpivot("rows_explained", list(FEATURES), "feature", "mean_abs_shap")
        .select("feature", "rows_explained", "mean_abs_shap")
        .withColumn("rank_no", global_row_number(F.desc("mean_abs_shap"), "feature"))
    )


def compute_hourly_shap_curve(explanations: DataFrame) -> DataFrame:
    """Compute the mean hour-of-day SHAP value and the mean label per hour, inside and outside the toll zone."""
    return explanations.groupBy("toll_zone", "hour_of_day").agg(
        F.expr("count(*) AS zone_hours"),
        F.expr("avg(y) AS mean_y"),
        F.expr("avg(shap_hour_of_day) AS mean_shap"),
    )


def compute_feature_dependence(explanations: DataFrame) -> DataFrame:
    """Compute the mean, min and max SHAP value per feature value. The range reflects feature interactions."""
    stack_args = ", ".join(
        f"'{name}', double(float({name})), shap_{name}" for name in FEATURES
    )
    return (
        explanations.selectExpr(
            f"stack({len(FEATURES)}, {stack_args}) AS (feature, value, shap)"
        )
        .groupBy("feature", "value")
        .agg(
            F.count("*").alias("zone_hours"),
            *(
                F.expr(f"{stat}(shap) AS {stat}_shap")
                for stat in ("mean", "min", "max")
            ),
        )
    )
