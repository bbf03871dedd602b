"""Test training on degenerate data: empty tables, a single class or constant features."""

import math

import pytest
from pytest import approx

from starsift.queries import classifiers
from tests import made_up, plain
from tests.comparing import assert_matches_sql

IDS = [f"R{n}" for n in range(40)]
TRAINING_IDS = [
    review_id for review_id in IDS if plain.draw("split42", review_id) < 0.7
]
N_TRAIN = len(TRAINING_IDS)
N_TEST = len(IDS) - len(TRAINING_IDS)


@pytest.fixture(scope="module")
def tables_of(small_tables, tmp_path_factory):
    def write_tables(reviews):
        data_dir = tmp_path_factory.mktemp("scant")
        return made_up.write_tables(
            small_tables, data_dir, keep_rows=False, reviews=reviews
        )

    return write_tables


@pytest.fixture(scope="module")
def one_label(tables_of):
    """Create tables where all training reviews are positive and all test reviews are negative."""
    ratings = {
        review_id: "5" if review_id in TRAINING_IDS else "1" for review_id in IDS
    }
    return tables_of(
        [made_up.review(id_, star_rating=stars) for id_, stars in ratings.items()]
    )


@pytest.fixture(scope="module")
def all_alike(tables_of):
    """Create tables with constant features and five-star ratings, bar one two-star training row."""
    return tables_of(
        [
            made_up.review(id_, star_rating="2" if id_ == TRAINING_IDS[0] else "5")
            for id_ in IDS
        ]
    )


@pytest.mark.parametrize(
    "query",
    [
        classifiers.logistic_fit,
        classifiers.predict_test_reviews,
        classifiers.best_model,
        classifiers.elastic_net_path,
        classifiers.train_and_score_new_reviews,
        classifiers.strongest_terms,
        classifiers.evaluate_without_leakage,
        classifiers.predict_star_rating,
        classifiers.random_forest_classifier,
    ],
)
def test_single_class_produces_no_model(spark, one_label, query):
    assert query(spark, one_label).collect() == []


def test_single_class_still_reports_row_counts(spark, one_label):
    rows = classifiers.train_and_evaluate(spark, one_label).collect()
    assert rows == [(N_TRAIN, N_TEST, 0, *[None] * 11)]


def test_naive_bayes_handles_single_class(spark, one_label):
    scored_df = classifiers.naive_bayes_classifier(spark, one_label)
    assert_matches_sql(scored_df, classifiers.NAIVE_BAYES_CLASSIFIER_SQL, one_label)


def test_first_backtest_year_has_no_training_data(spark, one_label):
    rows = classifiers.backtest_by_year(spark, one_label).collect()
    assert rows == [(2014, 0, 40, N_TRAIN, None)]


def test_constant_features_produce_intercept_only_model(spark, all_alike):
    rows = classifiers.logistic_fit(spark, all_alike).collect()
    assert rows == [(-1, approx(math.log(N_TRAIN - 1)))]


def test_ratings_unseen_in_training_have_zero_probability(spark, all_alike):
    rows = classifiers.predict_star_rating(spark, all_alike).collect()
    probabilities = (0, 1 / N_TRAIN, 0, 0, 1 - 1 / N_TRAIN)
    assert [row[1:] for row in rows] == [approx((5, 5, *probabilities))] * N_TEST


def test_grid_search_selects_weakest_penalty_when_no_fold_has_auc(spark, all_alike):
    rows = classifiers.grid_search_cv(spark, all_alike).collect()
    assert {(row.n_folds, row.mean_auc) for row in rows} == {(0, None)}
    assert [row[:2] for row in rows if row.is_best] == [(0, 0)]
    parameters = dict(classifiers.best_model(spark, all_alike).collect())
    assert [parameters[name] for name in ("regParam", "maxIter")] == ["0.0", "100"]
    assert float(parameters["intercept"]) == approx(math.log(N_TRAIN - 1))


def test_experiments_on_empty_tables(spark, empty_tables):
    curve = classifiers.learning_curve(spark, empty_tables).collect()
    assert curve == [(percent, 0, 0, None) for percent in (10, 25, 50, 100)]
    ablation = classifiers.feature_ablation(spark, empty_tables).collect()
    assert [row.auc for row in ablation] == [None] * 6
    assert classifiers.backtest_by_year(spark, empty_tables).collect() == []
    methods = classifiers.compare_text_preprocessing(spark, empty_tables).collect()
    assert [row[1:] for row in methods] == [(0, 0, None)] * 4
