"""Test MinHash signatures against exact weighted Jaccard similarity, and clusters against all-pairs comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from cordonlens.llm import minhash_dedup, queries
from cordonlens.llm.bag_minhash import Bags, compute_signatures, weighted_jaccard
from cordonlens.llm.batches import splitmix64
from cordonlens.llm.minhash_dedup import (
    MinHashConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.made_up import (
    make_documents_df,
    replace_random_words,
    preserves_conflicting_columns,
    make_random_text,
    reference_connected_components,
    with_conflicting_columns,
    split_words,
)


def as_bags(*weights) -> Bags:
    bag, element = np.nonzero(weights)
    return Bags(bag, splitmix64(element), np.array(weights)[bag, element])


def brute_force_dedup(texts: list[str]) -> dict[int, int]:
    bags = [
        Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4)))
        for w in map(split_words, texts)
    ]

    def is_near_duplicate(a: int, b: int) -> bool:
        overlap = sum(
            min(bags[a][shingle], bags[b][shingle])
            for shingle in bags[a].keys() & bags[b].keys()
        )
        return 5 * overlap >= 4 * (bags[a].total() + bags[b].total() - overlap)

    return reference_connected_components(
        range(len(texts)),
        (
            pair
            for pair in combinations(range(len(texts)), 2)
            if is_near_duplicate(*pair)
        ),
    )


def classes(df) -> dict[int, int]:
    return {row.doc_id: row.class_id for row in df.collect()}


@pytest.mark.parametrize(
    "first, second",
    [
        ([1], [3]),
        ([5, 0], [7, 1]),
        ([1000, 3, 0], [700, 90, 11]),
        ([1] * 900 + [0] * 100, [0] * 100 + [1] * 900),
        (list(range(60)), list(range(60))[::-1]),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(first, second):
    bags = as_bags(first, second)
    exact = np.minimum(first, second).sum() / np.maximum(first, second).sum()
    match_rates = np.array(
        [
            np.equal(*compute_signatures(bags, 2, 128, seed)).mean()
            for seed in range(100)
        ]
    )
    expected_std = np.sqrt(exact * (1 - exact) / 128)
    assert weighted_jaccard(
        bags, 2, np.array([0]), np.array([1])
    ).item() == pytest.approx(exact)
    assert match_rates.mean() == pytest.approx(exact, abs=4 * expected_std / 10)
    assert match_rates.std() == pytest.approx(expected_std, rel=0.25)


def test_signature_is_independent_of_other_bags_in_batch():
    rng = np.random.default_rng(0)
    weights = [
        rng.integers(0, high, 400) * (rng.random(400) < density)
        for high in (2, 50)
        for density in (0, 0.01, 1)
    ]
    unbatched = np.vstack(
        [compute_signatures(as_bags(bag_weights), 1, 125) for bag_weights in weights]
    )
    assert np.array_equal(
        compute_signatures(as_bags(*weights), len(weights), 125), unbatched
    )


@pytest.mark.parametrize("block_rows", [512, 2])
def test_clusters_match_brute_force_near_similarity_threshold(spark, block_rows):
    original = make_random_text(0, 200)
    chain = [make_random_text(1, 200)]
    passage = make_random_text(2, 100)
    for seed in range(12):
        chain.append(replace_random_words(chain[-1], 500 + seed, 3))
    texts = (
        [replace_random_words(original, seed, 6 - seed // 15) for seed in range(80)]
        + chain[::2]
        + chain[1::2]
    )
    texts += [f"{passage} {make_random_text(100 + n, 8 + n)}" for n in range(30)] + [
        texts[3]
    ] * 20
    expected = brute_force_dedup(texts)
    assert 20 < len(set(expected.values())) < 100
    assert (
        classes(
            cluster_near_duplicates(
                make_documents_df(spark, texts), MinHashConfig(block_rows=block_rows)
            )
        )
        == expected
    )


def test_finds_all_duplicates_with_few_comparisons_despite_shared_passage(
    spark, monkeypatch
):
    original_deal_into_tiles = minhash_dedup.deal_into_tiles
    max_group_sizes = []

    def spy_deal_into_tiles(members, *args):
        max_group_sizes.append(
            max(count for _, count in members.groupBy("group").count().collect())
        )
        return original_deal_into_tiles(members, *args)

    monkeypatch.setattr(minhash_dedup, "deal_into_tiles", spy_deal_into_tiles)
    texts = [
        f"{make_random_text(2, 100)} {make_random_text(100 + n, 40)}"
        for n in range(200)
    ]
    texts += [replace_random_words(texts[n], n, 2) for n in (50, 150)]
    assert classes(
        cluster_near_duplicates(
            make_documents_df(spark, texts), MinHashConfig(block_rows=4)
        )
    ) == brute_force_dedup(texts)
    assert max_group_sizes[0] > 150 and max_group_sizes[1] <= 32


def test_shingles_are_weighted_by_count_and_threshold_is_inclusive(spark):
    line = make_random_text(3, 20)
    words = make_random_text(4, 104).split()
    texts = [
        f"{line} " * 3,
        f"{line} " * 10,
        f"{line} " * 11,
        " ".join(words),
        " ".join(words[:84]),
    ]
    texts += [" ".join(words[21:]), "Hello, WORLD", "hello world!"]
    assert list(
        map(
            classes(cluster_near_duplicates(make_documents_df(spark, texts))).get,
            range(8),
        )
    ) == [0, 1, 1, 3, 3, 5, 6, 6]


def test_handles_edge_case_rows(spark):
    long_text = make_random_text(5, 50_000)
    texts = [
        None,
        "",
        "?!",
        "?!",
        "--",
        "twice",
        "twice",
        long_text,
        replace_random_words(long_text, 0, 300),
        "no id",
        "no id",
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, ids=[1, 2, 3, 4, 5, 6, 6, 8, 7, None, None])
    )
    deduplicated = drop_near_duplicates(docs)
    rows = deduplicated.orderBy("doc_id").collect()
    assert [row.doc_id for row in rows] == [None, None, 1, 3, 5, 6, 7]
    assert deduplicated.columns == docs.columns and preserves_conflicting_columns(rows)


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_near_duplicates_query_on_sample_documents(spark, tiny_dir):
    texts = (
        pd.read_parquet(f"{tiny_dir}/documents.parquet")
        .sort_values("doc_id")["text"]
        .tolist()
    )
    assert classes(queries.near_duplicates(spark, tiny_dir)) == brute_force_dedup(texts)
