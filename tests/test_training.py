"""Test how model training is distributed and reported, using synthetic examples."""

import pickle
import uuid
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark import RDD
from pyspark.ml.linalg import Vectors

from starsift.jobs.featurize import VECTOR_COLUMNS
from starsift.jobs.train import tune_and_test
from starsift.models import logistic, resident_descents, shared_passes
from starsift.models.examples import FeatureProfile, compute_feature_moments
from starsift.models.logistic import Penalty
from starsift.sources.tables import local_table
from tests import plain

SCHEMA = (
    "review_id string, fold int, label double, "
    "features struct<size long, indices array<long>, values array<double>>"
)


def create_training_df(spark, matrix: np.ndarray, labels: np.ndarray):
    rows = [
        (f"R{n}", n % 3, float(label), (len(row), np.flatnonzero(row), row[row != 0]))
        for n, (row, label) in enumerate(zip(matrix.astype(float), labels))
    ]
    return local_table(spark, rows, SCHEMA)


@pytest.fixture(scope="module")
def examples(spark):
    rng = np.random.default_rng(1)
    matrix = rng.poisson(0.7, (240, 6))
    matrix[:, 4] = np.arange(240) % 3 == 0
    matrix[:, 5] = 2
    return create_training_df(spark, matrix, matrix[:, 0] + rng.normal(size=240) > 0.7)


def test_merged_fold_profile_matches_direct_profile(examples):
    moments = compute_feature_moments(examples, 3)
    merged = FeatureProfile.merging(moments[moments.part != 0])
    direct = FeatureProfile.of(examples.where("fold != 0"))
    assert (merged.n_rows, merged.n_positive) == (160, direct.n_positive)
    assert list(merged.features) == [0, 1, 2, 3]
    pd.testing.assert_frame_equal(merged.varying, direct.varying)


def test_task_count_scales_with_data_size_not_cluster_size():
    assert [logistic.tasks_for(n, 8) for n in (0, 10**7, 10**8, 10**12)] == [
        1,
        5,
        16,
        50_000,
    ]
    assert logistic.tasks_for(10**12, 4000) == 50_000


def test_training_roc_curve_has_one_point_per_score(spark, tmp_path):
    reviews = [(f"R{n}", float(n % 7 < n / 500), n / 4000) for n in range(4000)]
    zero_vectors = [Vectors.sparse(1, {})] * 4
    rows = [
        (id_, label, *zero_vectors, Vectors.dense(value))
        for id_, label, value in reviews
    ]
    features_df = spark.createDataFrame(rows, ["review_id", "label", *VECTOR_COLUMNS])
    features_df.write.parquet(str(tmp_path / "features"))
    tune_and_test(
        spark, str(tmp_path / "features"), str(tmp_path / "out"), [logistic.RIDGE]
    )

    labels = np.array(
        [y for id_, y, _ in reversed(reviews) if plain.draw("split42", id_) < 0.7]
    )
    rates = [np.append(0, mask.cumsum()) / mask.sum() for mask in (1 - labels, labels)]
    curve = pq.read_table(tmp_path / "out/reports/training_roc").to_pandas()
    assert len(curve) > 2000
    np.testing.assert_allclose(
        curve.sort_values(["fpr", "tpr"])[["fpr", "tpr"]].T, rates
    )


def count_spark_jobs(spark, action) -> int:
    """Run `action` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group_id))


def test_fit_each_shares_data_passes_and_matches_separate_fits(spark, examples):
    penalties = [
        Penalty(0.01, 0.5),
        Penalty(0.01, 1.0),
        Penalty(0.02, 1.0),
        Penalty(0.05, 0.5),
    ]
    profile = FeatureProfile.of(examples)
    batched = {}
    separate = {}
    n_batched_jobs = count_spark_jobs(
        spark, lambda: batched.update(logistic.fit_each(examples, penalties, profile))
    )
    n_separate_jobs = count_spark_jobs(
        spark,
        lambda: separate.update(
            {p: logistic.fit(examples, p, profile) for p in penalties}
        ),
    )
    assert n_batched_jobs < n_separate_jobs / 3
    for penalty, model in batched.items():
        np.testing.assert_allclose(
            model.coefficients, separate[penalty].coefficients, atol=1e-4
        )
        assert model.intercept == pytest.approx(separate[penalty].intercept, abs=1e-4)


def test_unmaterialized_examples_are_computed_once(spark, examples):
    n_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_computed.add(len(batch))
            yield batch

    instrumented_df = examples.repartition(2).mapInArrow(count_rows, examples.schema)
    model = logistic.fit(instrumented_df, read_once=True)
    expected = logistic.fit(examples)
    assert n_computed.value == 240
    assert list(model.features) == list(expected.features)
    np.testing.assert_allclose(model.coefficients, expected.coefficients, atol=1e-5)


def test_wide_fit_converges_with_16_bit_gradients(spark, monkeypatch):
    rng, n_features = np.random.default_rng(3), 50_000
    indices = [np.unique(rng.integers(n_features, size=600)) for _ in range(150)]
    rows = [
        ("R", 0, n % 3 / 2 // 1, (n_features, i, 1.0 + i % 2))
        for n, i in enumerate(indices)
    ]
    wide_df = local_table(spark, rows, SCHEMA).repartition(2)
    gradient_sizes = set()
    original_sum_per_key = shared_passes.sum_per_key

    def sum_per_key_spy(*args):
        result = original_sum_per_key(*args)
        gradient_sizes.update(gradient.nbytes for *_, gradient in result.values())
        return result

    monkeypatch.setattr(shared_passes, "sum_per_key", sum_per_key_spy)
    monkeypatch.setattr(logistic, "tasks_for", lambda *_: 2)
    model = logistic.fit_each(wide_df, [logistic.RIDGE, Penalty(1.0)])[logistic.RIDGE]
    assert gradient_sizes == {2 * (len(model.features) + 1)}
    np.testing.assert_allclose(
        model.coefficients, logistic.fit(wide_df).coefficients, atol=1e-5
    )


def test_training_job_fits_only_final_model_separately(spark, tmp_path, monkeypatch):
    solve_calls, solve = [], logistic.Solver.solve
    monkeypatch.setattr(
        logistic.Solver, "solve", lambda *a: solve_calls.append(1) or solve(*a)
    )
    zero_vectors = [Vectors.sparse(1, {})] * 4
    rows = [
        (f"R{n}", float(n % 7 < n / 20), *zero_vectors, Vectors.dense(n))
        for n in range(140)
    ]
    features_df = spark.createDataFrame(rows, ["review_id", "label", *VECTOR_COLUMNS])
    features_df.write.parquet(str(tmp_path / "features"))
    metrics_df = tune_and_test(spark, str(tmp_path / "features"), str(tmp_path / "out"))
    assert len(solve_calls) == 1
    assert metrics_df.first().auc > 0.7


def test_wide_grid_search_collects_each_model_once_and_no_gradients(spark, monkeypatch):
    rng, n_features = np.random.default_rng(4), 50_000
    indices = [np.unique(rng.integers(n_features, size=600)) for _ in range(150)]
    rows = [
        ("R", 0, n % 3 / 2 // 1, (n_features, i, 1.0 + i % 2))
        for n, i in enumerate(indices)
    ]
    wide_df = local_table(spark, rows, SCHEMA)
    result_sizes, original_collect = [], RDD.collect

    def collect_spy(rdd):
        result = original_collect(rdd)
        result_sizes.append(len(pickle.dumps(result)))
        return result

    monkeypatch.setattr(RDD, "collect", collect_spy)
    models = logistic.fit_each(
        wide_df, [Penalty(n / 10) for n in range(18)], max_iter=12
    )
    total_model_bytes = sum(model.coefficients.nbytes for model in models.values())
    assert total_model_bytes < sum(result_sizes) < 1.01 * total_model_bytes


def test_executor_fits_match_driver_fits_without_leaking_rdds(
    spark, examples, monkeypatch
):
    def get_stored_rdds():
        checkpoints = set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/rdd-*"))
        return checkpoints | set(spark.sparkContext._jsc.getPersistentRDDs())

    monkeypatch.setattr(logistic, "tasks_for", lambda *_: 3)
    monkeypatch.setattr(shared_passes, "MAX_COEFFICIENTS_PER_PASS", 12)
    penalties = [Penalty(0.0), Penalty(0.01, 0.5), logistic.RIDGE]
    profile = FeatureProfile.of(examples)
    fit = partial(
        logistic.fit_each, examples.repartition(3), penalties, profile, max_iter=4
    )
    driver_models = fit()
    rdds_before = get_stored_rdds()

    monkeypatch.setattr(shared_passes, "MAX_GRADIENT_BYTES_FOR_DRIVER", 0)
    monkeypatch.setattr(shared_passes, "BYTES_PER_BUNDLE", 1)
    monkeypatch.setattr(resident_descents, "SUMS_PER_MERGE", 2)
    monkeypatch.setattr(resident_descents, "PASSES_PER_CHECKPOINT", 3)
    executor_models = fit()
    assert get_stored_rdds() <= rdds_before
    for penalty, model in driver_models.items():
        np.testing.assert_allclose(
            executor_models[penalty].coefficients, model.coefficients, 1e-9
        )
        assert executor_models[penalty].intercept == pytest.approx(
            model.intercept, rel=1e-9
        )
