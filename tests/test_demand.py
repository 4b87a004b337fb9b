"""Test zone-hour sampling, demand model fitting and SHAP explanations."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cordonlens import Sampling
from cordonlens.models.sampling import RandomOrder
from cordonlens.operators import demand
from cordonlens.plans.demand import queries
from cordonlens.runtime import materialize
from tests.compare import as_pandas, assert_same_rows
from tests.made_up import QUICK_STUDY

SHAP_COLUMNS = [f"shap_{name}" for name in demand.FEATURES]


@pytest.fixture(scope="module")
def features(spark, small_dir):
    return materialize(queries.demand_features(spark, small_dir))


@pytest.fixture(scope="module")
def explanations(features):
    return materialize(demand.DemandModel(features, QUICK_STUDY).explanations())


@pytest.fixture(scope="module")
def explained(explanations):
    return as_pandas(explanations)


@pytest.mark.parametrize("sorted_rows", [1, 1000])
def test_random_order_selects_exact_row_count(spark, sorted_rows):
    df = spark.range(50_000)
    order = RandomOrder(df, ["id"], seed=1, sorted_rows=sorted_rows)
    sizes = [0, 1, 12_345, 49_999, 50_000, 60_000]
    sample_counts = df.select(
        *(F.count_if(order.among_first(size)) for size in sizes)
    ).first()
    assert list(sample_counts) == [min(size, 50_000) for size in sizes]


def test_samples_are_exact_uniform_and_deterministic(features):
    sampling = Sampling(sample_rows=5001, explain_rows=400)
    sample = as_pandas(demand.sample_and_split(features, sampling))
    train, test, to_explain = (
        sample.query(expr)
        for expr in ("subset == 'train'", "subset == 'test'", "to_explain")
    )
    assert (len(train), len(test), len(to_explain)) == (4001, 1000, 400)
    assert (
        set(to_explain["subset"]) == {"test"}
        and not sample.duplicated(list(demand.ZONE_HOUR_KEYS)).any()
    )
    for subset, population in (
        (sample, as_pandas(features)),
        (train, sample),
        (to_explain, test),
    ):
        expected = population["hour_of_day"].value_counts(normalize=True) * len(subset)
        assert (
            subset["hour_of_day"].value_counts().sub(expected, fill_value=0).abs()
            / np.sqrt(expected)
        ).max() < 4

    assert_same_rows(demand.sample_and_split(features.repartition(7), sampling), sample)
    reseeded = as_pandas(
        demand.sample_and_split(features, Sampling(sample_rows=5001, seed=1))
    )
    assert len(reseeded.merge(sample, on=list(demand.ZONE_HOUR_KEYS))) < 4000


def test_sample_larger_than_table_returns_all_rows(spark, small_dir, features):
    sample = as_pandas(queries.sample_and_split_zone_hours(spark, small_dir))
    assert len(sample) == features.count()
    assert (sample["to_explain"] == sample["subset"].eq("test")).all()


def test_shap_values_are_additive_and_depend_only_on_features(explained, features):
    assert len(explained) == features.count()
    total = explained["base_value"] + explained[SHAP_COLUMNS].sum(axis=1)
    assert np.allclose(total, explained["prediction"], atol=1e-10)
    train = explained.query("subset == 'train'")
    assert explained["base_value"].unique() == pytest.approx(
        [train["prediction"].mean()]
    )
    assert (
        explained.groupby(list(demand.FEATURES))[["prediction", *SHAP_COLUMNS]]
        .nunique()
        .max(axis=None)
        == 1
    )


@pytest.mark.parametrize(
    "query", [queries.demand_model_scores, queries.demand_shap_values]
)
def test_queries_fit_same_model(spark, small_dir, explained, query):
    result_df = query(spark, small_dir, QUICK_STUDY)
    assert_same_rows(result_df, explained[result_df.columns])


def test_held_out_labels_do_not_leak_into_training(explanations, explained, features):
    corrupted_df = explanations.withColumn(
        "y", F.expr("if(subset = 'test', 99, y)")
    ).select(features.columns)
    columns = [*demand.ZONE_HOUR_KEYS, "subset", "prediction"]
    assert_same_rows(
        demand.DemandModel(corrupted_df, QUICK_STUDY).scores().select(columns),
        explained[columns],
    )


def test_fit_report(spark, small_dir, explained):
    report = as_pandas(
        queries.demand_model_fit(spark, small_dir, QUICK_STUDY)
    ).set_index("subset")
    assert (
        report.loc["train", "zone_hours"] == round(0.8 * len(explained))
        and report.loc["train", "r_squared"] > 0
    )
    for subset, pdf in explained.groupby("subset"):
        sse = np.square(pdf["y"] - pdf["prediction"]).sum()
        sst = np.square(pdf["y"] - pdf["y"].mean()).sum()
        assert report.loc[subset].tolist() == pytest.approx(
            [len(pdf), sse, sst, 1 - sse / sst]
        )


def test_importance_and_hour_curve_match_aggregated_shap_values(
    spark, small_dir, explained
):
    means = explained[SHAP_COLUMNS].abs().mean().to_numpy()
    ranked = pd.DataFrame(
        {
            "feature": demand.FEATURES,
            "rows_explained": len(explained),
            "mean_abs_shap": means,
        }
    )
    ranked = ranked.sort_values(
        ["mean_abs_shap", "feature"], ascending=[False, True]
    ).assign(rank_no=range(1, 11))
    assert_same_rows(
        queries.run_demand_study(spark, small_dir, QUICK_STUDY),
        ranked,
        check_types=False,
    )

    curve = explained.groupby(["toll_zone", "hour_of_day"], as_index=False).agg(
        zone_hours=("y", "size"),
        mean_y=("y", "mean"),
        mean_shap=("shap_hour_of_day", "mean"),
    )
    assert_same_rows(
        queries.demand_shap_hour_curve(spark, small_dir, QUICK_STUDY), curve
    )


def test_dependence_covers_all_feature_values(explanations, explained):
    aggregations = {
        "zone_hours": "size",
        "mean_shap": "mean",
        "min_shap": "min",
        "max_shap": "max",
    }
    values = explained[list(demand.FEATURES)].astype("float32").astype(float)
    expected = {
        name: explained[f"shap_{name}"].groupby(values[name]).agg(**aggregations)
        for name in demand.FEATURES
    }
    expected = pd.concat(expected, names=["feature", "value"]).reset_index()
    assert_same_rows(demand.compute_feature_dependence(explanations), expected)


def test_model_preserves_existing_train_test_split(features):
    sample_df = demand.sample_and_split(
        features, Sampling(sample_rows=500, explain_rows=40)
    )
    to_explain = as_pandas(
        demand.DemandModel(sample_df, QUICK_STUDY).scores().where("to_explain")
    )
    assert to_explain["subset"].tolist() == ["test"] * 40


def test_recovers_synthetic_daily_seasonality_on_held_out_rows(features):
    noise = "pmod(xxhash64(locationid, trip_date, hour_of_day), 1000) / 2000"
    synthetic_df = features.withColumn(
        "y", F.expr(f"sin(hour_of_day / 4 + toll_zone) + 0.3 * is_weekend + {noise}")
    )
    explanations = materialize(
        demand.DemandModel(synthetic_df, QUICK_STUDY).explanations()
    )
    assert (
        demand.build_fit_report(explanations).where("subset = 'test'").first().r_squared
        > 0.9
    )
    assert (
        demand.compute_feature_importance(explanations)
        .where("rank_no = 1")
        .first()
        .feature
        == "hour_of_day"
    )
    for _, curve in as_pandas(demand.compute_hourly_shap_curve(explanations)).groupby(
        "toll_zone"
    ):
        assert curve["mean_y"].corr(curve["mean_shap"]) > 0.9


def test_hour_importance_is_negligible_when_label_is_independent_of_hour(features):
    noise = "pmod(xxhash64(locationid, trip_date, hour_of_day), 1000) / 10000"
    synthetic_df = features.withColumn(
        "y", F.expr(f"sin(month) + 0.5 * toll_zone + 0.3 * is_weekend + {noise}")
    )
    ranked = as_pandas(
        demand.compute_feature_importance(
            demand.DemandModel(synthetic_df, QUICK_STUDY).explanations()
        )
    )
    importance = ranked.set_index("feature")["mean_abs_shap"]
    assert (
        importance.idxmax() == "month"
        and importance["hour_of_day"] < 0.01 * importance.max()
    )


def test_hour_curve_correlates_with_observed_demand(spark, medium_dir):
    curves = as_pandas(
        queries.demand_shap_hour_curve(spark, medium_dir, QUICK_STUDY)
    ).groupby("toll_zone")
    assert [curve["mean_y"].corr(curve["mean_shap"]) > 0.7 for _, curve in curves] == [
        True,
        True,
    ]


def test_empty_input_returns_empty_reports(features):
    explanations = demand.DemandModel(features.limit(0), QUICK_STUDY).explanations()
    for build_report in (
        demand.build_fit_report,
        demand.compute_feature_importance,
        demand.compute_hourly_shap_curve,
    ):
        assert build_report(explanations).isEmpty()
