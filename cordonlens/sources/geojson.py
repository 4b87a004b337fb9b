"""Read and write the zone map as a GeoJSON FeatureCollection with one feature per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cordonlens.runtime import create_literal_df, union_all
from cordonlens.sources.paths import Location

_COLLECTION_PREFIX = '{"type":"FeatureCollection","features":['
_COLLECTION_SUFFIX = "]}"
_FEATURE_PREFIX = '{"type":"Feature",'


def write_features(layer: DataFrame, output_dir: str, file_name: str) -> None:
    """Write one feature per row to a single file. The output is small, with one row per zone shape.

    `geometry` holds a GeoJSON string; any value that is not a JSON object becomes a null geometry. All other columns
    become properties, including null values. Features are sorted by the first column.
    """
    properties = F.to_json(
        F.struct(*layer.drop("geometry").columns), {"ignoreNullFields": "false"}
    )
    geometry = F.when(
        F.json_object_keys("geometry").isNotNull(),
        F.translate("geometry", "\r\n", "  "),
    )
    feature_json = F.format_string(
        _FEATURE_PREFIX + '"properties":%s,"geometry":%s}',
        properties,
        geometry.otherwise("null"),
    )
    features_df = layer.select(
        F.lit(1).alias("part"),
        F.col(layer.columns[0]).alias("id"),
        feature_json.alias("line"),
    )
    header_footer_df = create_literal_df(
        layer.sparkSession,
        [(0, _COLLECTION_PREFIX), (2, _COLLECTION_SUFFIX)],
        "part int, line string",
    )
    lines_df = (
        union_all([features_df, header_footer_df])
        .repartition(1)
        .sortWithinPartitions("part", "id", "line")
        .withColumn("line_no", F.monotonically_increasing_id())
        .selectExpr("concat(if(part = 1 AND line_no > 1, ',', ''), line)")
    )
    Location(layer.sparkSession, output_dir).publish_file(
        file_name, lines_df.write.format("text")
    )


def read_features(spark: SparkSession, path: str, properties_schema: str) -> DataFrame:
    """Read a file written by `write_features`, returning the declared properties and the geometry as a string."""
    schema = f"properties struct<{properties_schema}>, geometry string"
    return (
        spark.read.text(path)
        .selectExpr("trim(LEADING ',' FROM value) AS line")
        .where(F.col("line").startswith(_FEATURE_PREFIX))
        .select(F.from_json("line", schema, {"mode": "FAILFAST"}).alias("feature"))
        .select("feature.properties.*", "feature.geometry")
    )
