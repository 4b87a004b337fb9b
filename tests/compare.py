"""Helpers for collecting Spark and DuckDB results and comparing them regardless of row order."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cordonlens.plans.plain_sql import load_sql


@cache
def _collect_query(query: Callable, spark: SparkSession, data_dir: str) -> pa.Table:
    return query(spark, data_dir).toArrow()


@contextmanager
def prefetch_queries(
    spark: SparkSession, data_dir: str, queries: Iterable[Callable]
) -> Iterator[Callable]:
    """Run queries concurrently, since one leaves most cores idle. Yield a function that waits for a query's result."""
    pool = ThreadPoolExecutor(4)
    futures = {
        query: pool.submit(_collect_query, query, spark, data_dir) for query in queries
    }
    try:
        yield lambda query: futures[query].result()
    finally:
        pool.shutdown(cancel_futures=True)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(data_dir: str, query_name: str) -> pd.DataFrame:
    """Run the named reference SQL query and return a pandas DataFrame."""
    return run_sql(data_dir, load_sql(query_name)).to_pandas()


def as_pandas(table: DataFrame | pa.Table | pd.DataFrame) -> pd.DataFrame:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return table.to_pandas() if isinstance(table, pa.Table) else table


def _sort_rows(df: pd.DataFrame) -> pd.DataFrame:
    float_cols = list(df.select_dtypes("float"))
    sort_cols = [name for name in df if name not in float_cols] + float_cols
    df = df.reset_index(drop=True)
    return df.loc[
        df.round(dict.fromkeys(float_cols, 6)).sort_values(sort_cols).index
    ].reset_index(drop=True)


def assert_same_rows(
    actual, expected, tolerance: float = 1e-9, check_types: bool = True
) -> None:
    pd.testing.assert_frame_equal(
        _sort_rows(as_pandas(actual)),
        _sort_rows(as_pandas(expected)),
        check_types,
        rtol=1e-9,
        atol=tolerance,
    )


def values(df: DataFrame, column: str) -> list:
    return [row[column] for row in df.collect()]
