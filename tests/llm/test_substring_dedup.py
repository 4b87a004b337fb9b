"""Test substring deduplication against a brute-force reference that counts every sliding window."""

import hashlib
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cordonlens.llm import queries
from cordonlens.llm.substring_dedup import (
    compute_bucket_pointers,
    decode_kept_bytes,
    remove_repeated_passages,
)
from tests.llm.made_up import (
    make_documents_df,
    replace_random_words,
    preserves_conflicting_columns,
    make_random_text,
    with_conflicting_columns,
)


def reference_substring_dedup(texts: list, length: int) -> list[tuple[list, bytes]]:
    """Return the removed spans and remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[i : i + length])
        for data in encoded
        for i in range(len(data) - length + 1)
    )
    results = []
    for data in encoded:
        duplicate_mask = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if counts[hash(data[i : i + length])] > 1:
                duplicate_mask[i : i + length] = True
        spans = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        results.append(
            (spans.tolist(), np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes())
        )
    return results


def assert_matches_reference(rows: list, length: int) -> None:
    actual = [([list(span) for span in row.removed], bytes(row.kept)) for row in rows]
    assert actual == reference_substring_dedup([row.text for row in rows], length)


@settings(deadline=None, database=None)
@given(st.text("ab", min_size=1, max_size=120), st.integers(1, 130))
def test_bucket_pointers_match_sorted_suffix_ranks(text, depth):
    prefixes = [text[start : start + depth] for start in range(len(text))]
    pointers = compute_bucket_pointers(np.frombuffer(text.encode(), np.uint8), depth)
    assert pointers.tolist() == [sorted(prefixes).index(prefix) for prefix in prefixes]


def test_match_boundaries(spark):
    letters = "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz", k=1000))
    texts = [
        f"<{letters[:199]}>",
        f"[{letters[:199]}]",
        f"<{letters[200:400]}>",
        f"[{letters[200:400]}]",
        letters[400:550],
        letters[550:700],
        letters[400:700],
        "x" * 200,
        "y" * 201,
        f"é{letters[700:900]}ä",
        f"ũ{letters[700:900]}ö",
    ]
    rows = (
        remove_repeated_passages(make_documents_df(spark, texts))
        .withColumn("left", decode_kept_bytes())
        .orderBy("doc_id")
        .collect()
    )
    assert_matches_reference(rows, 200)
    assert [row.left for row in rows] == [
        *texts[:2],
        "<>",
        "[]",
        *texts[4:8],
        "",
        "ä",
        "Ŷ",
    ]


@pytest.mark.parametrize(
    "length, group_bytes", [(200, 1 << 20), (200, 900), (12, 40), (1, 1)]
)
def test_results_are_independent_of_how_oversized_groups_are_split(
    spark, length, group_bytes
):
    passage = make_random_text(0, 45)
    original = make_random_text(1, 300)
    rng = random.Random(2)
    texts = [
        f"{make_random_text(10 + n, n % 30)} {passage[n % 7 * 20 :]} {make_random_text(100 + n, n % 11)}"
        for n in range(60)
    ]
    texts += [replace_random_words(original, seed, 8) for seed in range(12)] + [
        "ab" * 300,
        "ba" * 99,
        "\0" * 230,
    ]
    texts += ["".join(rng.choices("ab", k=700)) for _ in range(5)]
    deduplicated = remove_repeated_passages(
        make_documents_df(spark, texts), length, group_bytes=group_bytes
    )
    assert_matches_reference(deduplicated.collect(), length)


def test_handles_edge_case_rows(spark):
    long_text = make_random_text(3, 40_000)
    texts = [
        None,
        "",
        "short",
        "short",
        *[make_random_text(4, 50)] * 2,
        make_random_text(5, 50),
        make_random_text(6, 50),
        long_text + long_text[65_400:66_000],
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, ids=[1, 2, 3, 3, 4, 4, 4, None, None])
    )
    rows = remove_repeated_passages(docs).collect()
    assert len(rows) == len(texts) and preserves_conflicting_columns(rows)
    assert_matches_reference(rows, 200)


def test_handles_empty_input(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_repeated_passages_query_on_sample_documents(spark, tiny_dir):
    docs = pd.read_parquet(f"{tiny_dir}/documents.parquet")
    expected = {
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, (spans, kept_bytes) in zip(
            docs["doc_id"],
            docs["text"],
            reference_substring_dedup(list(docs["text"]), 200),
        )
    }
    assert (
        set(map(tuple, queries.repeated_passages(spark, tiny_dir).collect()))
        == expected
    )
