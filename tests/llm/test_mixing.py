"""Test that every prefix of the mixed output stays within one block of the target source weights."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cordonlens.llm import queries
from cordonlens.llm.mixing import (
    MixtureConfig,
    mix_sources,
    schedule_pfair_period,
    compute_temperature_quotas,
)
from cordonlens.runtime import create_literal_df
from tests.compare import as_pandas, assert_same_rows
from tests.llm.made_up import (
    preserves_conflicting_columns,
    make_source_rows_df,
    with_conflicting_columns,
)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 60), min_size=1, max_size=12).filter(any))
def test_pfair_lag_is_under_one_block_for_every_source(slot_counts):
    period = sum(slot_counts)
    schedule = schedule_pfair_period(slot_counts)
    assert sorted(slot for source_slots in schedule for slot in source_slots) == list(
        range(period)
    )
    for count, source_slots in zip(slot_counts, schedule):
        elapsed = np.arange(period + 1)
        assert (
            np.abs(np.searchsorted(source_slots, elapsed) * period - elapsed * count)
            < period
        ).all()


@pytest.mark.parametrize("block_rows", [1, 4])
def test_mix_follows_weights_until_a_source_is_exhausted(spark, block_rows):
    docs = make_source_rows_df(
        spark, {"web": 900, "books": 130, "code": 200, "unwanted": 50}
    )
    weights = {"web": 0.5, "books": 0.3, "code": 0.2}
    mixed = as_pandas(mix_sources(docs, MixtureConfig(weights), block_rows))
    selected = mixed.query("selected").sort_values("position")
    assert len(mixed) == 1280 and selected["position"].tolist() == list(
        range(len(selected))
    )
    assert (
        set(selected["source"]) == set(weights)
        and selected["source"].eq("books").sum() == 130 - 130 % block_rows
    )
    assert (
        selected.eval("release <= slot < deadline").all()
        and (selected["share"] == selected["source"].map(weights)).all()
    )
    for source, weight in weights.items():
        lag = selected["source"].eq(source).cumsum() - weight * np.arange(
            1, len(selected) + 1
        )
        assert lag.abs().max() < block_rows


def test_order_depends_on_seed_but_not_partitioning(spark):
    docs = make_source_rows_df(spark, {"a": 300, "b": 50})
    config = MixtureConfig({"a": 2, "b": 1})
    baseline = as_pandas(mix_sources(docs, config))
    assert_same_rows(mix_sources(docs.repartition(7), config), baseline)
    reseeded = as_pandas(mix_sources(docs, config, seed=1))
    assert set(reseeded.query("selected")["doc_id"]) != set(
        baseline.query("selected")["doc_id"]
    )


def test_temperature_quotas_downsample_large_source_without_being_limited_by_tiny_ones(
    spark,
):
    docs = make_source_rows_df(
        spark, {"hot": 1600, "b": 200, "c": 190, "tiny": 1, None: 9}
    )
    selected_by_source = (
        as_pandas(mix_sources(docs, compute_temperature_quotas(docs)))
        .fillna({"source": "?"})
        .groupby("source")["selected"]
    )
    assert selected_by_source.sum().to_dict() == pytest.approx(
        {"hot": 800, "b": 200, "c": 190, "tiny": 1, "?": 9}, abs=2
    )


def test_tiny_sources_are_not_downsampled_in_large_corpus(spark):
    sizes = {"a": 30_000, "b": 30_000, "tiny": 1, None: 2}
    docs = make_source_rows_df(spark, sizes)
    selected_counts = (
        mix_sources(docs, compute_temperature_quotas(docs))
        .where("selected")
        .groupBy("source")
        .count()
    )
    assert dict(selected_counts.collect()) == {
        "a": 21_214,
        "b": 21_214,
        "tiny": 1,
        None: 2,
    }


def test_meets_quotas_and_deadlines_with_thousands_of_sources(spark):
    sizes = {"hot": 20_000} | {f"site{n}": 1 + n % 40 for n in range(2000)}
    docs = make_source_rows_df(spark, sizes)
    mean_size = sum(sizes.values()) / len(sizes)
    quotas = {
        source: round(min(size, (size * mean_size) ** 0.5))
        for source, size in sizes.items()
    }
    selected = (
        as_pandas(mix_sources(docs, compute_temperature_quotas(docs)))
        .query("selected")
        .sort_values("position")
    )
    assert (
        len(selected) == sum(quotas.values())
        and selected["source"].value_counts().to_dict() == quotas
    )
    assert (
        selected["position"].tolist() == list(range(len(selected)))
        and selected.eval("release <= slot < deadline").all()
    )
    prior_count = selected.groupby("source").cumcount()
    quota = selected["source"].map(quotas)
    for step in (0, 1):
        assert (
            (prior_count + step) * len(selected) - (selected["position"] + step) * quota
        ).abs().max() < len(selected)


def test_quotas_too_large_to_broadcast_are_filled_in_full_blocks(spark, monkeypatch):
    monkeypatch.setattr("cordonlens.llm.frames.STORED_BROADCAST_BYTES", -1)
    docs = with_conflicting_columns(
        make_source_rows_df(spark, {"a": 50, None: 9, "short": 3, "unwanted": 8})
    )
    quotas = create_literal_df(
        spark,
        [("a", 21), (None, 100), ("short", 3), ("absent", 8)],
        "source string, quota long",
    )
    rows = mix_sources(docs, quotas, block_rows=4).collect()
    selected = [row for row in rows if row.selected]
    assert len(rows) == 70 and preserves_conflicting_columns(rows)
    assert (
        sorted(row.position for row in selected) == list(range(28))
        and sum(row.source == "a" for row in selected) == 20
    )


def test_handles_edge_case_rows(spark):
    docs = make_source_rows_df(spark, {"a": 10, None: 3, "other": 2}).selectExpr(
        "nullif(doc_id % 2, 0) AS doc_id", "source"
    )
    rows = mix_sources(
        with_conflicting_columns(docs), MixtureConfig({"a": 2, "absent": 5}, rest=1)
    ).collect()
    assert sorted(row.position for row in rows) == list(
        range(15)
    ) and preserves_conflicting_columns(rows)
    assert not any(
        row.selected
        for row in mix_sources(docs, MixtureConfig({"absent": 1})).collect()
    )
    assert (
        mix_sources(docs.limit(0), compute_temperature_quotas(docs.limit(0))).collect()
        == []
    )


@pytest.mark.parametrize("weights", [{}, {"a": -1, "b": 2}, {"a": 1, "b": 10**7}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        MixtureConfig(weights).slots()


def test_source_mix_query_on_sample_documents(spark, tiny_dir):
    selected = (
        as_pandas(queries.source_mix(spark, tiny_dir))
        .query("selected")
        .sort_values("position")
    )
    lag = (
        selected.groupby("source").cumcount()
        + 1
        - selected["share"] * (selected["position"] + 1)
    )
    assert selected["doc_id"].is_unique and len(selected) > 150 and lag.abs().max() < 1
