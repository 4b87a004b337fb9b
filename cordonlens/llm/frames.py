"""DataFrame helpers for row keys, intermediate tables, and joins that avoid column name collisions."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cordonlens.runtime import (
    broadcast_if_small,
    estimate_size_bytes,
    materialize,
    new_scratch_path,
    get_shared_dir,
)
from cordonlens.sources.paths import Location, NewFolder

# Compressed Parquet expands roughly 10x when loaded into a hash table.
STORED_BROADCAST_BYTES = 4 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[[DataFrame], DataFrame]


class CachedBroadcast:
    """A broadcast variable for a small object from this package, deserialized once per Python worker and cached.

    The object's classes are serialized with it, so the package need not be installed on executors.
    """

    def __init__(self, spark: SparkSession, value: object):
        self._box = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    @property
    def value(self):
        cache = self._box.value
        if "packed" in cache:
            cache["value"] = cloudpickle.loads(cache.pop("packed"))
        return cache["value"]


def text_bytes(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, replacing nulls with empty bytes."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def row_keys(id_col: str, text_col: str) -> dict[str, Column]:
    """Return two compact, non-null key columns that distinguish documents even with duplicate or null ids."""
    return {
        "doc": F.coalesce(F.col(id_col).cast("long"), F.xxhash64(text_bytes(text_col))),
        "version": F.hash(text_bytes(text_col)),
    }


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select the key columns `doc` and `version`, plus `text` as bytes."""
    keys = [key.alias(name) for name, key in row_keys(id_col, text_col).items()]
    return docs.select(*keys, text_bytes(text_col).alias("text"))


def unique_column_name(frame: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `frame`."""
    existing_names = {column.lower() for column in frame.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def join_lookup(
    frame: DataFrame,
    lookup: DataFrame,
    keys: Mapping[str, Column],
    build_outputs: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Add columns to `frame` by left-joining `lookup`, which must be unique on the join keys.

    `build_outputs` receives the matching lookup row as a struct, which is null if there is no match.
    """
    key_col = unique_column_name(frame, "keys")
    match_col = unique_column_name(frame, "match")
    # Compute the join keys up front to avoid shuffling text that is only needed to derive them.
    keyed = frame.withColumn(
        key_col, F.struct(*(value.alias(key) for key, value in keys.items()))
    )
    lookup_structs = lookup.select(F.struct(*lookup.columns).alias(match_col))
    joined = keyed.join(
        lookup_structs,
        [F.col(match_col)[key] == F.col(key_col)[key] for key in keys],
        "left",
    )
    return joined.withColumns(build_outputs(F.col(match_col))).drop(key_col, match_col)


def join_skewed_lookup(
    frame: DataFrame,
    lookup: DataFrame,
    keys: Mapping[str, Column],
    build_outputs: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Run `join_lookup` against a materialized table on join keys that may be heavily skewed, such as a host.

    A small lookup table is broadcast. Otherwise, hot keys that exceed the mean shuffle partition size are salted, and
    their lookup rows are replicated for each salt value. There are fewer hot keys than partitions.
    """
    if estimate_size_bytes(lookup) <= STORED_BROADCAST_BYTES:
        return join_lookup(frame, F.broadcast(lookup), keys, build_outputs)
    n_partitions = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = F.xxhash64(*keys.values())
    salt_col = unique_column_name(frame, "salt")
    key_counts = materialize(frame.groupBy(key_hash.alias("key")).count())
    rows_per_partition = max(
        1, (key_counts.agg(F.sum("count")).first()[0] or 0) / n_partitions
    )
    hot_keys = F.broadcast(key_counts.where(F.col("count") > rows_per_partition))
    row_hash = F.xxhash64(F.struct("*").cast("string"))

    def assign_salt(match: Column) -> dict[str, Column]:
        return {
            salt_col: F.when(match.isNull(), 0).otherwise(
                F.pmod(row_hash, F.ceil(match["count"] / rows_per_partition))
            )
        }

    def explode_salts(match: Column) -> dict[str, Column]:
        return {
            salt_col: F.explode(
                F.sequence(
                    F.lit(0),
                    F.coalesce(
                        F.ceil(match["count"] / rows_per_partition) - 1, F.lit(0)
                    ),
                )
            )
        }

    salted = join_lookup(frame, hot_keys, {"key": key_hash}, assign_salt)
    salted_lookup = join_lookup(
        lookup, hot_keys, {"key": F.xxhash64(*keys)}, explode_salts
    )
    return join_lookup(
        salted,
        salted_lookup.hint("merge"),
        {**keys, salt_col: F.col(salt_col)},
        build_outputs,
    ).drop(salt_col)


def hint_shuffle_hash(frame: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a narrow build side that grows with the corpus and must not be broadcast."""
    return frame.hint("shuffle_hash")


def usually_small(frame: DataFrame) -> DataFrame:
    """Mark a materialized table for broadcast if its files are small; otherwise use a shuffle join."""
    return broadcast_if_small(frame, STORED_BROADCAST_BYTES)


def store(frame: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize `frame` as a Parquet table, in the shared directory by default, and clean up its shuffle files.

    Unlike a checkpoint, the table is compact, supports column pruning and has a known size.
    """
    spark = frame.sparkSession
    path = path or new_scratch_path(spark, "table")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        frame.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a `store` function that writes to a temporary directory, which is discarded on exit."""
    with NewFolder(Location(spark, get_shared_dir(spark)), "tables-") as temp_dir:
        yield lambda frame: store(frame, str(NewFolder(temp_dir, "table-")))
