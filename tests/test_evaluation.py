import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pytest import approx

from starsift.operators import evaluation, roc, roc_sketches
from starsift.queries import metrics
from starsift.sources.tables import local_table
from tests import plain
from tests.comparing import assert_same_rows

SCHEMA = "label double, probability double"


@pytest.fixture(scope="module")
def ten_scores(spark):
    labels = [1, 1, 0, 1, 0, 1, 0, 0, 0, 0]
    return local_table(
        spark, zip(labels, [0.9, 0.8, 0.8, 0.6, 0.55, 0.4, 0.3, 0.2, 0.1, 0.1]), SCHEMA
    )


@pytest.fixture(scope="module")
def many_scores(spark):
    """Return scores for four models: wide range, 1e-9 range, many ties and imbalanced labels."""
    rng = random.Random(3)
    distributions = {
        "spread": (0.5, lambda x: x),
        "packed": (0.8, lambda x: 0.9 + x * 1e-9),
        "tied": (0.8, lambda x: 0.5 if 0.3 < x < 0.6 else x),
        "lopsided": (0.9998, lambda x: x),
    }
    rows = []
    for name, (positive_rate, transform) in distributions.items():
        labels = (rng.random() < positive_rate for _ in range(25_000))
        rows += [(name, float(y), transform(rng.betavariate(2 + y, 2))) for y in labels]
    return local_table(spark, rows, f"model string, {SCHEMA}").repartition(5)


def test_classification_metrics_at_default_threshold(ten_scores):
    assert evaluation.confusion_table(ten_scores).collect() == [(0, 4, 2), (1, 1, 3)]
    metrics_row = evaluation.compute_classification_metrics(ten_scores).first()
    assert tuple(metrics_row) == approx((10, 3, 2, 1, 4, 0.7, 0.6, 0.75, 2 / 3))


def test_precision_is_null_without_positive_predictions(ten_scores):
    row = evaluation.with_classification_metrics(
        evaluation.confusion_counts(ten_scores, threshold=0.95)
    ).first()
    assert (row.precision, row.recall, row.f1) == (None, 0, None)


def test_roc_curve_lists_each_point_once(ten_scores):
    counts = [(0, 0), (0, 1), (1, 2), (1, 3), (2, 3), (2, 4), (3, 4), (4, 4), (6, 4)]
    points = roc.compute_roc_curve(ten_scores).select("fpr", "tpr")
    assert_same_rows(points, [(fp / 6, tp / 4) for fp, tp in counts])


def test_auc_matches_mllib_evaluator(ten_scores):
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0)
    auc = roc.compute_auc(ten_scores).first().auc
    assert [auc, evaluator.evaluate(ten_scores)] == approx([41 / 48] * 2)


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([0.0, 1.0]), st.sampled_from([0.0, 0.2, 0.5, 0.7, 1.0])
        )
    )
)
def test_metrics_match_brute_force_reference(spark, rows):
    actual = roc.compute_metrics(local_table(spark, rows, SCHEMA)).first()
    assert actual.auc == approx(
        plain.brute_force_auc([y for y, _ in rows], [p for _, p in rows])
    )
    assert actual.tp == sum(y == 1 and p > 0.5 for y, p in rows)
    assert actual.tp + actual.fp + actual.fn + actual.tn == actual.n_rows == len(rows)


def test_approx_auc_is_within_tolerance_across_score_distributions(many_scores):
    exact = sorted(roc.compute_auc(many_scores, ["model"]).collect())
    estimated = sorted(roc_sketches.estimate_auc(many_scores, ["model"]).collect())
    assert estimated == [(*row[:3], approx(row.auc, abs=0.002)) for row in exact]


def test_approx_auc_handles_small_constant_and_single_class_inputs(
    spark, awkward_tables
):
    exact = sorted(metrics.roc_auc(spark, awkward_tables).collect())
    estimated = sorted(metrics.approx_roc_auc(spark, awkward_tables).collect())
    assert estimated == [(*row[:3], approx(row.auc, abs=0.002)) for row in exact]
    assert {row.model_name: row.auc for row in estimated}["baseline"] == 0.5


def test_approx_roc_curve_is_independent_of_other_models(spark):
    df = spark.range(0, 150 * 1500, 1, 1).selectExpr(
        "id div 1500 AS model",
        "double(id % 3 > 0) AS label",
        "abs(sin(id)) AS probability",
    )
    all_points = roc_sketches.approximate_roc_curve(df, ["model"]).toArrow().to_pylist()
    single_curve = roc_sketches.approximate_roc_curve(df.where("model = 7"), ["model"])
    assert_same_rows(
        single_curve, [point.values() for point in all_points if point["model"] == 7]
    )


def test_approx_roc_curve_is_within_tolerance_of_every_exact_point(many_scores):
    exact = roc.compute_roc_curve(many_scores, ["model"]).toPandas()
    downsampled = roc_sketches.approximate_roc_curve(many_scores, ["model"]).toPandas()
    assert len(downsampled.merge(exact)) == len(downsampled)
    for model, points in exact.groupby("model"):
        curve = downsampled[downsampled.model == model].sort_values("point_no")
        assert list(curve.point_no) == list(range(len(curve))) and len(curve) <= 1002
        assert curve.threshold.iloc[1:].is_monotonic_decreasing
        rates = curve[["fpr", "tpr"]].to_numpy()
        assert rates[[0, -1]].tolist() == [[0, 0], [1, 1]]
        distances = [
            np.abs(rates - point).max(axis=1).min()
            for point in points[["fpr", "tpr"]].values
        ]
        assert max(distances) <= 0.005


def test_approx_roc_curve_excludes_single_class_models(spark, awkward_tables):
    auc_rows = metrics.roc_auc(spark, awkward_tables).collect()
    models_with_curve = {
        row.model_name
        for row in metrics.approx_roc_curve(spark, awkward_tables).collect()
    }
    assert models_with_curve == {
        row.model_name for row in auc_rows if row.auc is not None
    }
    assert len(models_with_curve) < len(auc_rows)
