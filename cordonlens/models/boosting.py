"""Distributed training of gradient-boosted regression trees with squared loss (Friedman 2001), using MLlib.

MLlib runs one Spark job per level of each tree, so training several hundred trees takes minutes even on small inputs.
Fit independent models concurrently, and avoid refitting the same model.
"""

import hashlib
from collections.abc import Sequence
from contextlib import suppress

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cordonlens.config import Boosting
from cordonlens.models.forest import Forest, Trees, feature_values
from cordonlens.runtime import materialize, get_shared_dir
from cordonlens.sources.paths import Location, NewFolder


def fit_forest(
    training_df: DataFrame, features: Sequence[str], label: str, settings: Boosting
) -> Forest | None:
    """Fit a model on all rows, or return None if the input is empty.

    MLlib's sampling depends on partitioning and row order, so rows are repartitioned and sorted by value to make
    training deterministic. The learning rate is halved because MLlib fits twice the residual.
    """
    spark = training_df.sparkSession
    partitioned_df = _prepare_training_data(training_df, features, label).repartition(
        settings.partitions, *features, "label"
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    assembled_df = materialize(
        assembler.transform(partitioned_df.sortWithinPartitions(*features, "label"))
    )
    if assembled_df.isEmpty():
        return None
    model = GBTRegressor(
        maxIter=settings.trees,
        maxDepth=settings.depth,
        stepSize=settings.rate / 2,
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=str(float(settings.column_share)),
        maxBins=settings.bins,
        seed=settings.seed,
    ).fit(assembled_df)
    return Forest(spark, features, _read_trees(spark, model, settings)).covering(
        assembled_df
    )


def fit_forest_cached(
    training_df: DataFrame, features: Sequence[str], label: str, settings: Boosting
) -> Forest | None:
    """Call `fit_forest`, caching the result per Spark application by training data and settings.

    This avoids refitting when several reports use the same model. `training_df` is read twice on a cache miss.
    """
    spark = training_df.sparkSession
    checksum = F.sum(F.xxhash64("*").cast("decimal(38, 0)"))
    fingerprint = tuple(
        _prepare_training_data(training_df, features, label)
        .agg(F.count("*"), checksum)
        .first()
    )
    filename = (
        hashlib.sha256(
            repr((fingerprint, tuple(features), settings)).encode()
        ).hexdigest()
        + ".json"
    )
    cache_dir = (
        Location(spark, get_shared_dir(spark))
        / f"forests-{spark.sparkContext.applicationId}"
    )
    if (cache_dir / filename).exists():
        return Forest.from_json(spark, (cache_dir / filename).read_text())
    if forest := fit_forest(training_df, features, label, settings):
        with suppress(FileExistsError):
            cache_dir.create_file(filename, forest.to_json())
    return forest


def _prepare_training_data(
    training_df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    return training_df.select(
        *feature_values(features), F.col(label).cast("float").alias("label")
    )


def _read_trees(
    spark: SparkSession, model: GBTRegressionModel, settings: Boosting
) -> Trees:
    """Extract the splits and leaf values, which MLlib only exposes through the saved model."""
    with NewFolder(
        Location(spark, get_shared_dir(spark)), "boosted-trees-"
    ) as model_dir:
        model.write().save(str(model_dir))
        node_table = (
            spark.read.parquet(f"{model_dir}/data")
            .select("treeID", "nodeData.*")
            .toArrow()
        )
    nodes = {(node["treeID"], node["id"]): node for node in node_table.to_pylist()}

    trees = Trees.blank(settings.trees, settings.depth)
    for tree_id, weight in enumerate(model.treeWeights):
        stack = [(nodes[tree_id, 0], 0, 0)]
        while stack:
            node, level, position = stack.pop()
            if node["leftChild"] < 0:
                trees.value[tree_id, position << (settings.depth - level)] = (
                    weight * node["prediction"]
                )
                continue
            trees.feature[tree_id, 2**level - 1 + position] = node["split"][
                "featureIndex"
            ]
            trees.threshold[tree_id, 2**level - 1 + position] = node["split"][
                "leftCategoriesOrThreshold"
            ][0]
            for branch, child_id in enumerate((node["leftChild"], node["rightChild"])):
                stack.append(
                    (nodes[tree_id, child_id], level + 1, 2 * position + branch)
                )
    return trees
