"""Tests for shared helpers: word hashing, connected components, tiling and intermediate tables."""

import random
from collections import Counter
from itertools import combinations
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cordonlens.llm.batches import MemoizedFunction, rebatch_by_key
from cordonlens.llm.components import connected_components, find_local_roots
from cordonlens.llm.frames import join_skewed_lookup, store, temporary_tables
from cordonlens.llm.tiles import deal_into_tiles, get_tile_pairs
from cordonlens.llm.words import Words
from cordonlens.runtime import create_literal_df
from tests.compare import as_pandas
from tests.llm.made_up import reference_connected_components, split_words


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from([*"aB é_\0.", "abcdefgh"]), max_size=20).map(
            "".join
        ),
        max_size=6,
    )
)
def test_word_and_shingle_hashes_match_iff_values_are_equal(texts):
    words = Words.of(pa.array(texts, pa.string()))
    expected = [split_words(text) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    for width in (1, 3):
        shingles = [
            tuple(w[i : i + width])
            for w in expected
            if w
            for i in range(max(1, len(w) - width + 1))
        ]
        hashes = words.shingles(width)[0].tolist()
        assert (
            len(set(zip(shingles, hashes, strict=True)))
            == len(set(shingles))
            == len(set(hashes))
        )


def test_memoized_function_computes_each_string_once_until_cache_is_full():
    seen = []

    def compute_lengths(strings: pa.Array) -> pa.Array:
        seen.extend(strings.to_pylist())
        return pc.binary_length(strings)

    memoized = MemoizedFunction(compute_lengths, capacity_bytes=100)
    for batch in ([b"a", b"bb", b"a"], [b"bb", b"c" * 100], [b"a"]):
        assert memoized(pa.array(batch)).to_pylist() == list(map(len, batch))
    assert seen == [b"a", b"bb", b"c" * 100, b"a"]


def test_rebatch_by_key_keeps_each_group_in_one_batch():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [2], [], [2, 3], [4])
    ]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [1],
        [2, 2, 2],
        [3],
        [4],
    ]


def test_connected_components_match_reference_on_chain_star_and_random_edges(spark):
    rng = random.Random(0)
    chain = rng.sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((999, node) for node in range(100, 400)), (5, 5)]
    edges += [(rng.randrange(400, 999), rng.randrange(400, 999)) for _ in range(250)]
    expected = reference_connected_components(range(1000), edges)
    actual = connected_components(
        create_literal_df(spark, edges * 2, "a long, b long")
    ).collect()
    assert dict(actual) == {
        node: root for node, root in expected.items() if root != node
    }
    assert find_local_roots(1000, *np.array(edges).T).tolist() == list(
        expected.values()
    )


def test_tiles_are_bounded_and_pair_each_probe_with_each_member_once(spark):
    rows = [(n, 0 if n < 150 else n // 3, n % 4 == 0) for n in range(180)]
    members = create_literal_df(spark, rows, "id long, group long, probe boolean")
    pair_counts = Counter()
    for _, tile in as_pandas(deal_into_tiles(members, F.col("id"), F.lit(0.1))).groupby(
        ["group", "left", "right"]
    ):
        left, right, pair_mask = get_tile_pairs(pa.Table.from_pandas(tile))
        pair_counts.update(
            frozenset(tile["id"].iloc[[left[a], right[b]]])
            for a, b in np.argwhere(pair_mask)
        )
        assert len(tile) < 40
    expected_pairs = [
        (a, b) for a, b in combinations(rows, 2) if a[1] == b[1] and (a[2] or b[2])
    ]
    assert pair_counts == Counter(frozenset((a[0], b[0])) for a, b in expected_pairs)


def test_temporary_tables_are_deleted_and_stored_results_persist(spark):
    with temporary_tables(spark) as store_temp:
        temp_df = store_temp(spark.range(5))
        result = store(temp_df.where("id > 2"))
    assert result.count() == 2 and not any(
        Path(urlparse(file).path).exists() for file in temp_df.inputFiles()
    )


@pytest.fixture
def partitions_as_shuffled(spark):
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


def test_skewed_join_key_is_spread_across_tasks(
    spark, monkeypatch, partitions_as_shuffled
):
    monkeypatch.setattr("cordonlens.llm.frames.STORED_BROADCAST_BYTES", -1)
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id > 1 THEN id END AS key"
    skewed_df = spark.range(4000).selectExpr(
        "id", key_expr, "map(1, 2) AS `a.map`", "'mine' AS _salt"
    )
    lookup_df = store(spark.range(3000).selectExpr("id AS key", "id + 7 AS value"))

    def join_lookup(df):
        return join_skewed_lookup(
            df,
            lookup_df,
            {"key": F.col("key")},
            lambda match: {"value": match["value"]},
        )

    rows = sorted(
        join_lookup(skewed_df).withColumn("task", F.spark_partition_id()).collect(),
        key=lambda row: row.id,
    )
    assert [row.value for row in rows] == [
        7 if n % 2 == 0 else n + 7 if 1 < n < 3000 else None for n in range(4000)
    ]
    assert {row["_salt"] for row in rows} == {"mine"}
    assert max(Counter(row.task for row in rows if row.key == 0).values()) < 1200
    assert join_lookup(skewed_df.where("id < 0")).collect() == []
