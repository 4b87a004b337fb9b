"""Test the subsequence kernel against its definition, and the classifier on held-out labels and obfuscated insults."""

import random
from collections import Counter
from itertools import combinations, groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from cordonlens.llm import queries
from cordonlens.llm.string_kernel import LandmarkIndex, SubsequenceKernel
from cordonlens.llm.toxicity import (
    THRESHOLD,
    ToxicityTrainingConfig,
    score_toxicity,
    train_toxicity,
)
from cordonlens.runtime import create_literal_df
from tests.compare import as_pandas, assert_same_rows, values
from tests.llm.made_up import (
    make_documents_df,
    preserves_conflicting_columns,
    make_random_text,
    with_conflicting_columns,
)

# The insulting sentences are synthetic test data.
INSULTS = ("blockhead", "nincompoop", "dimwit", "scoundrel")


def make_labels_df(spark, labels):
    return create_literal_df(spark, enumerate(labels), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    labels = [int(n % 5 == 0) for n in range(500)]
    keywords = [
        rng.choice(INSULTS if label else ("friend", "block", "ahead", "sound"))
        for label in labels
    ]
    sentences = [
        f"{make_random_text(n, 5)} {keyword} {make_random_text(-n - 1000, 4)}."
        for n, keyword in enumerate(keywords)
    ]
    return train_toxicity(
        make_documents_df(spark, sentences),
        make_labels_df(spark, labels),
        ToxicityTrainingConfig(landmarks=64),
    )


@pytest.fixture(scope="module")
def sample_scores(spark, small_dir):
    return as_pandas(queries.toxicity_scores(spark, small_dir))


@pytest.mark.parametrize(
    "kernel", [SubsequenceKernel(), SubsequenceKernel(4, 20, 0.7, 1)]
)
def test_kernel_matches_sum_over_all_subsequences(kernel):
    def extract_features(word: str) -> Counter:
        letters = [letter for letter, _ in groupby(f" {word} ")]
        weights = Counter()
        for indices in combinations(range(len(letters)), kernel.length):
            if (gaps := indices[-1] - indices[0] + 1 - kernel.length) <= kernel.max_gap:
                weights["".join(letters[i] for i in indices)] += kernel.decay**gaps
        return weights

    def dot_product(a: str, b: str) -> float:
        b_features = extract_features(b)
        return sum(
            weight * b_features[key] for key, weight in extract_features(a).items()
        )

    words = ["banana", "bandana", "dimwit", "dimxwit", "ööl水", "a", ""]
    cosines = [
        [
            dot_product(a, b) / (np.sqrt(dot_product(a, a) * dot_product(b, b)) or 1)
            for b in words
        ]
        for a in words
    ]
    (actual,) = LandmarkIndex(kernel, words).similarities(words)
    assert actual == pytest.approx(np.array(cosines) ** kernel.degree)


@pytest.mark.parametrize(
    "word",
    [
        "dimwit",
        "DIMWIT!",
        "d.i.m.w.i.t",
        "d i m w i t",
        "diiimwiiit",
        "blockxhead",
        "scouqndrel",
        "nincompoops",
    ],
)
def test_detects_obfuscated_insults(model, word):
    toxic_score, clean_score = model.scores(
        pa.array(
            [
                f"{make_random_text(9000, 6)} {keyword} {make_random_text(9001, 3)}"
                for keyword in (word, "friend")
            ]
        )
    )
    assert toxic_score >= THRESHOLD > clean_score


def test_handles_edge_case_rows_and_insult_at_end_of_long_document(spark, model):
    long_text = ". ".join(make_random_text(5000 + n, 10) for n in range(3000))
    texts = [
        None,
        "",
        " \n ...",
        "xé水" * 500_000,
        long_text,
        long_text,
        f"{long_text}. You dimwit. Such a scoundrel",
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, ids=[None, 1, 2, 3, 4, 4, 5])
    )
    rows = score_toxicity(docs, model).orderBy("doc_id").collect()
    assert [row.predicted for row in rows] == [
        0,
        0,
        0,
        0,
        0,
        0,
        1,
    ] and preserves_conflicting_columns(rows)
    assert rows[0].score == rows[1].score and rows[4].score == rows[5].score
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []
    assert (
        len(model.scores(pa.array([b"", None]))) == 2
        and 0 < model.scores(pa.array([b"\xff \xc3"]))[0] < THRESHOLD
    )


@pytest.mark.parametrize(
    "labels, expected",
    [([], 0), ([0, 0, None], 0), ([1, 1, 7], 1), ([0, None, None, 1], 0.5)],
)
def test_scores_fall_back_to_base_rate_when_either_class_has_no_words(
    spark, labels, expected
):
    docs = make_documents_df(spark, ["one text", "another", "a third", None])
    scored = score_toxicity(docs, train_toxicity(docs, make_labels_df(spark, labels)))
    assert values(scored, "score") == pytest.approx([expected] * 4, abs=1e-6)


def test_precision_and_recall_on_held_out_documents(small_dir, sample_scores):
    rows = sample_scores.query("held_out").merge(
        pd.read_parquet(f"{small_dir}/labels.parquet")
    )
    true_positives = (rows["predicted"] & rows["toxic"]).sum()
    assert (
        true_positives >= 0.85 * rows["toxic"].sum()
        and true_positives >= 0.85 * rows["predicted"].sum()
    )
    assert sample_scores["score"].between(0, 1).all()
    assert (sample_scores["predicted"] == (sample_scores["score"] >= 0.3)).all()


def test_held_out_labels_and_metadata_columns_do_not_leak_into_scores(
    spark, small_dir, sample_scores, tmp_path
):
    labels = pd.read_parquet(f"{small_dir}/labels.parquet")
    labels.loc[
        labels["doc_id"].isin(sample_scores.query("held_out")["doc_id"]), "toxic"
    ] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    docs = pd.read_parquet(f"{small_dir}/documents.parquet").assign(
        lang="xx", source=None
    )
    docs[::-1].to_parquet(tmp_path / "documents.parquet", index=False)
    assert_same_rows(
        queries.toxicity_scores(spark, str(tmp_path)), sample_scores, tolerance=1e-6
    )
