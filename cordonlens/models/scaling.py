"""Feature scaling that keeps units and outliers from dominating distance calculations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cordonlens.functions.numeric import clip


def winsorized_z_scores(
    df: DataFrame, key: str, features: Sequence[str], tail: float = 0.01
) -> DataFrame:
    """Clip each feature to its exact tail quantiles and standardize it, returning `z_<feature>` columns per `key`.

    Uses the population standard deviation, and a constant feature becomes 0. Exact quantiles shuffle all values of a
    feature to one partition, so this is intended for aggregated data such as a table of zones.
    """
    window = Window.partitionBy("feature")
    value = F.col("value")
    lower, upper = (F.percentile(value, q).over(window) for q in (tail, 1 - tail))
    has_variance = F.min(value).over(window) < F.max(value).over(window)
    z_score = F.try_divide(
        value - F.avg(value).over(window), F.stddev_pop(value).over(window)
    )
    return (
        df.unpivot(key, list(features), "feature", "value")
        .withColumn("value", clip(value, lower, upper))
        .withColumn("z", F.coalesce(F.when(has_variance, z_score), F.lit(0.0)))
        .groupBy(key)
        .agg(
            *(
                F.expr(f"max(z) FILTER (WHERE feature = '{name}') AS z_{name}")
                for name in features
            )
        )
    )
