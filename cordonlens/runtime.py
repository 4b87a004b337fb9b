"""Spark runtime helpers: shared scratch space, checkpointing, size-checked broadcasts and concurrent actions."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BROADCAST_THRESHOLD_BYTES = 16 * 1024 * 1024


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may do without the setting; it gets a temporary folder until Python exits.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="cordonlens-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to the shared directory, so the result survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def repartition_by_cores(frame: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition `frame` by `keys` into one partition per core.

    Use this before expensive work on a small aggregate, which adaptive query execution would coalesce into one task.
    """
    return frame.repartition(frame.sparkSession.sparkContext.defaultParallelism, *keys)


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate for `frame`, which is based on its source file sizes."""
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_if_small(
    frame: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Add a broadcast hint if the estimated size is at most `max_bytes`; leave larger inputs to a shuffle join."""
    return F.broadcast(frame) if estimate_size_bytes(frame) <= max_bytes else frame


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame with its rows embedded in the query plan, so reading it starts no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda acc, frame: acc.unionByName(frame, allowMissingColumns=True), frames
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]], max_workers: int = 8
) -> list:
    """Run independent Spark actions concurrently under the caller's job group and return their results in order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
