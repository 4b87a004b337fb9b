"""Test that each pipeline stage removes exactly the rows injected to trigger it."""

from shutil import copy

import pandas as pd
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cordonlens.llm.frames import store
from tests.compare import as_pandas
from tests.llm.made_up import replace_random_words, make_random_text


@pytest.fixture
def folder(small_dir, tmp_path):
    for name in ("labels", "benchmark"):
        copy(f"{small_dir}/{name}.parquet", tmp_path)
    return tmp_path


def test_each_stage_drops_expected_rows_from_previous_output(spark, small_dir):
    benchmark_text = pd.read_parquet(f"{small_dir}/benchmark.parquet")["text"][0]
    # The insults are synthetic test data.
    injected_texts = {
        100: f"{make_random_text(100, 40)}. You stupid idiot. What worthless trash.",
        101: make_random_text(0, 120),
        102: replace_random_words(make_random_text(1, 120), 0, 1),
        103: f"{make_random_text(103, 40)} {benchmark_text}",
        104: None,
        105: "",
    }
    rows = pd.DataFrame(
        ({n: make_random_text(n, 120) for n in range(90)} | injected_texts).items(),
        columns=["doc_id", "text"],
    )
    rows = rows.assign(
        source=["hot"] * 80 + ["b"] * 8 + [None] * 8,
        score=1,
        others=2,
        selected=3,
        **{"odd.name": 4},
    )
    docs = spark.createDataFrame(pd.concat([rows, rows[85:86]]))
    dropped_by_stage = {}
    remaining_ids = set(rows["doc_id"])
    for name, stage in corpus_pipeline.STAGES:
        docs = store(stage(spark, docs, small_dir))
        output = as_pandas(docs)
        assert list(output) == list(rows) + ["shard", "slot"] * (name == "sharding")
        dropped_by_stage[name], remaining_ids = remaining_ids - set(
            output["doc_id"]
        ), set(output["doc_id"])

    dropped_by_mixing = dropped_by_stage.pop("mixing")
    assert dropped_by_stage.pop("sharding") == set()
    assert dropped_by_stage == {
        "toxicity": {100},
        "near_duplicates": {101, 102, 105},
        "decontamination": {103},
    }
    assert 25 <= len(dropped_by_mixing) <= 35 and dropped_by_mixing <= set(range(80))
    assert (
        len(output.merge(rows)) == len(output) == len(remaining_ids)
        and not output.duplicated(["shard", "slot"]).any()
    )


def test_pipeline_filters_and_deduplicates_sample_documents(spark, small_dir):
    output = as_pandas(corpus_pipeline.run(spark, small_dir))
    labels = pd.read_parquet(f"{small_dir}/labels.parquet")
    assert (
        output["text"].is_unique
        and len(output) > 650
        and set(output["shard"]) == set(range(24))
    )
    assert output.merge(labels)["toxic"].mean() < labels["toxic"].mean() / 5


def test_handles_empty_input(spark, small_dir, folder):
    pq.write_table(
        pq.read_table(f"{small_dir}/documents.parquet")[:0],
        folder / "documents.parquet",
    )
    assert corpus_pipeline.run(spark, str(folder)).collect() == []
