"""Test that shards have balanced sizes, contiguous slots and similar source distributions."""

import zlib

import pandas as pd
import pytest

from cordonlens.llm import queries
from cordonlens.llm.sharding import assign_shards, write_shards
from tests.compare import as_pandas, assert_same_rows
from tests.llm.made_up import (
    preserves_conflicting_columns,
    make_source_rows_df,
    with_conflicting_columns,
)


def assert_balanced(rows: pd.DataFrame, num_shards: int) -> None:
    sizes = rows["shard"].value_counts().reindex(range(num_shards), fill_value=0)
    assert sizes.sum() == len(rows) and sizes.max() - sizes.min() <= 1
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in rows.groupby("shard")["slot"]
    )


def test_shards_are_stratified_by_source_regardless_of_partitioning(spark):
    sizes = {"hot": 2000, "b": 701, "c": 333, "d": 25, "e": 1}
    docs = make_source_rows_df(spark, sizes)
    rows = as_pandas(assign_shards(docs))
    assert_balanced(rows, 24)
    assert (
        pd.crosstab(rows["shard"], rows["source"]) - pd.Series(sizes) / 24
    ).abs().max(axis=None) < 2
    assert_same_rows(assign_shards(docs.repartition(5)), rows)
    assert (
        len(as_pandas(assign_shards(docs, seed=1)).merge(rows, on=["doc_id", "shard"]))
        < len(rows) / 10
    )


def test_single_row_sources_are_spread_across_shards(spark):
    rows = as_pandas(
        assign_shards(
            make_source_rows_df(
                spark, {"hot": 400} | {f"site{n}": 1 for n in range(400)}
            ),
            shards=4,
        )
    )
    assert (
        rows["source"].eq("hot").groupby(rows["shard"]).mean().between(0.4, 0.6).all()
    )


@pytest.mark.parametrize("shards", [3, 40])
def test_handles_edge_case_rows(spark, shards):
    docs = make_source_rows_df(spark, {"a": 10, None: 7}).selectExpr(
        "nullif(doc_id % 3, 0) AS doc_id", "source", "'x' AS slot"
    )
    sharded = assign_shards(with_conflicting_columns(docs), shards)
    assert preserves_conflicting_columns(sharded.collect()) and sharded.count() == 17
    assert_balanced(as_pandas(sharded.select("shard", "slot")), shards)


def test_handles_empty_input(spark):
    assert assign_shards(make_source_rows_df(spark, {})).collect() == []


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(make_source_rows_df(spark, {"a": 70, "b": 20}), shards=3),
        str(tmp_path / "out"),
    )
    for shard in range(3):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        assert pd.concat(map(pd.read_parquet, files))["slot"].tolist() == list(
            range(30)
        )


def test_shard_assignments_query_on_sample_documents(spark, tiny_dir):
    docs = pd.read_parquet(f"{tiny_dir}/documents.parquet")
    rows = as_pandas(queries.shard_assignments(spark, tiny_dir)).merge(
        docs, validate="one_to_one"
    )
    encoded = rows["text"].str.encode("utf-8")
    assert_balanced(rows, 24)
    assert (
        len(rows) == len(docs)
        and set(rows["law"]) == {"rows"}
        and rows["grown_shard"].isna().all()
    )
    assert (rows["size"] == encoded.map(len) + 8).all() and (
        rows["text_crc32"] == encoded.map(zlib.crc32)
    ).all()
