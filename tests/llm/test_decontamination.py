"""Test the prefix-filtered join against a brute-force n-gram lookup at every word position."""

import hashlib
import random
from collections import defaultdict

import pandas as pd
import pytest

from cordonlens.llm import queries
from cordonlens.llm.decontamination import ContaminationConfig, find_contamination
from cordonlens.runtime import create_literal_df
from tests.llm.made_up import (
    make_documents_df,
    preserves_conflicting_columns,
    make_random_text,
    with_conflicting_columns,
    split_words,
)


def reference_contamination(texts, items, window_words: int = 13) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(1, len(words) - window_words + 1) if words else 0):
            ngram_index[tuple(words[start : start + window_words])].add(item_id)
    results = []
    for words in map(split_words, texts):
        hit_positions, matched_ids = set(), set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if (ngram := tuple(words[start : start + size])) in ngram_index:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= ngram_index[ngram]
        item_ids = sorted(str(item_id) for item_id in matched_ids - {None})
        results.append(
            (
                len(words),
                len(hit_positions),
                item_ids,
                bool(hit_positions) and 20 * len(hit_positions) >= len(words),
            )
        )
    return results


def run_contamination_check(spark, docs, items, settings=ContaminationConfig()) -> list:
    rows = find_contamination(
        docs, create_literal_df(spark, items, "item_id long, text string"), settings
    ).collect()
    actual = [(row.n_words, row.n_hit, row.item_ids, row.contaminated) for row in rows]
    assert actual == reference_contamination(
        [row.text for row in rows], items, settings.window_words
    )
    return rows


def test_ngram_matching_tokenization_and_contamination_threshold(spark):
    words = make_random_text(0, 30).split()
    items = [
        (10, " ".join(words)),
        (9, " ".join(words[5:18])),
        (2, "Café X_1"),
        (3, "solo"),
    ]
    texts = [
        " ".join(words[:12]),
        ",\n".join(words[4:20]),
        f"{' '.join(words[-13:])} {make_random_text(1, 247)}",
        f"{make_random_text(2, 248)} {' '.join(words[:13])}",
        " ".join(reversed(words)),
        "CAFé-x 1",
        "CAFÉ x 1",
        "café x",
        "1 solo solo soloist",
    ]
    rows = sorted(
        run_contamination_check(spark, make_documents_df(spark, texts), items)
    )
    assert [row.n_hit for row in rows] == [0, 16, 13, 13, 0, 3, 0, 0, 2]
    assert rows[1].item_ids == ["10", "9"] and [
        rows[2].contaminated,
        rows[3].contaminated,
    ] == [True, False]


@pytest.mark.parametrize(
    "settings",
    [ContaminationConfig(), ContaminationConfig(window_words=6, shingle_words=1)],
)
def test_matches_reference_when_all_shingles_are_frequent(spark, settings):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 300))) for _ in range(60)]
    items = [(n, " ".join(rng.choices("ab", k=rng.randint(7, 20)))) for n in range(12)]
    assert (
        sum(
            row.n_hit > 0
            for row in run_contamination_check(
                spark, make_documents_df(spark, texts), items, settings
            )
        )
        > 20
    )


def test_handles_edge_case_rows_and_preserves_columns(spark):
    passage = make_random_text(4, 20)
    items = [
        (1, passage),
        (1, passage),
        (1, "same id"),
        (2, None),
        (3, "..."),
        (None, "no name"),
        (4, "y" * 999),
    ]
    texts = [
        None,
        "",
        passage,
        passage,
        "same id",
        "no name",
        f"{make_random_text(5, 90_000)} {passage}",
        "y" * 999,
        "y" * 998,
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, ids=[1, 2, 3, 3, 3, None, None, 4, 5])
    )
    rows = run_contamination_check(spark, docs, items)
    assert len(rows) == len(texts) and preserves_conflicting_columns(rows)


@pytest.mark.parametrize("texts, items", [([], [(1, "a b")]), (["a b"], [])])
def test_handles_empty_tables(spark, texts, items):
    assert len(
        run_contamination_check(spark, make_documents_df(spark, texts), items)
    ) == len(texts)


def test_query_matches_reference_on_sample_documents(spark, small_dir):
    docs, items = (
        pd.read_parquet(f"{small_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    expected = {
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, (n_words, n_hit, item_ids, contaminated) in zip(
            docs["doc_id"], reference_contamination(docs["text"], items.values)
        )
    }
    assert any(row[-1] for row in expected)
    assert (
        set(map(tuple, queries.benchmark_contamination(spark, small_dir).collect()))
        == expected
    )
