"""Compare trained models with a reference solver fitted on reference features."""

import re
from collections import Counter
from copy import copy
from itertools import groupby, pairwise

import numpy as np
import pytest
from pytest import approx

from starsift.queries import classifiers
from tests import plain, plain_stemmer


@pytest.fixture(scope="module")
def corpus(awkward_tables):
    return plain.usable(awkward_tables)


@pytest.fixture(scope="module")
def train(corpus):
    return [document for document in corpus if document.is_training]


@pytest.fixture(scope="module")
def held_out(corpus):
    return sorted(
        (d for d in corpus if not d.is_training), key=lambda d: d.row["review_id"]
    )


@pytest.fixture(scope="module")
def encoder(corpus):
    return plain.Encoder(corpus)


@pytest.fixture(scope="module")
def ridge(encoder, train):
    return fit(encoder, train)


def encode_documents(encoder, documents, without=range(0)):
    return [
        {i: v for i, v in encoder.vector(d).items() if i not in without}
        for d in documents
    ]


def labels(documents):
    return np.array([document.label for document in documents])


def fit(encoder, documents, *penalty):
    return plain.ReferenceLogisticModel(
        encode_documents(encoder, documents), labels(documents), *penalty
    )


def compute_model_auc(model, encoder, documents):
    return plain.brute_force_auc(
        labels(documents), model.margins(encode_documents(encoder, documents))[:, 0]
    )


def test_ridge_fit_converges_to_reference_optimum(spark, awkward_tables, ridge):
    weights = dict(classifiers.logistic_fit(spark, awkward_tables).collect())
    intercept = weights.pop(-1)
    assert sorted(weights) == ridge.features
    coefficients = np.array([weights[feature] for feature in ridge.features])
    assert ridge.objective(coefficients, intercept) == approx(
        ridge.objective(), rel=1e-6
    )


def test_held_out_probabilities_match_reference(
    spark, awkward_tables, ridge, encoder, held_out
):
    rows = sorted(classifiers.predict_test_reviews(spark, awkward_tables).collect())
    assert [(r.review_id, r.label) for r in rows] == [
        (d.row["review_id"], d.label) for d in held_out
    ]
    expected = ridge.probabilities(encode_documents(encoder, held_out))
    assert [row.probability for row in rows] == approx(expected, abs=1e-3)
    for row in rows:
        assert row.probability == approx(1 / (1 + np.exp(-row.margin)))
        assert row.prediction == (row.probability > 0.5)


def test_elastic_net_path_converges_to_reference_optima(
    spark, awkward_tables, encoder, train
):
    rows = classifiers.elastic_net_path(spark, awkward_tables).collect()
    assert len({(row.reg, row.l1_ratio) for row in rows}) == 10
    for row in rows:
        reference_model = fit(encoder, train, row.reg, row.l1_ratio)
        assert row.objective == approx(reference_model.objective(), rel=1e-3)
        assert row.n_train == len(train)
        assert (row.log_loss < row.objective) == (row.n_nonzero > 0)


def test_grid_search_reports_mean_auc_and_best_params(
    spark, awkward_tables, encoder, train
):
    rows = classifiers.grid_search_cv(spark, awkward_tables).collect()
    rows_by_params = {(row.reg, row.l1_ratio): row for row in rows}
    assert len(rows_by_params) == 18
    assert all(row.n_folds == 3 and 0 <= row.mean_auc <= 1 for row in rows)
    for params in [(0.2, 0.0), (1.0, 0.0), (0.2, 0.5), (0.4, 1.0)]:
        fold_aucs = [
            compute_model_auc(
                fit(encoder, [d for d in train if d.fold != fold], *params),
                encoder,
                [d for d in train if d.fold == fold],
            )
            for fold in range(3)
        ]
        assert rows_by_params[params].mean_auc == approx(np.mean(fold_aucs), abs=0.005)
    best = min(rows, key=lambda row: (-row.mean_auc, row.reg, row.l1_ratio))
    assert [row for row in rows if row.is_best] == [best]


def test_tuned_model_is_evaluated_on_test_split(
    spark, awkward_tables, encoder, train, held_out
):
    (row,) = classifiers.train_and_evaluate(spark, awkward_tables).collect()
    y_true = labels(held_out)
    assert (row.n_train, row.n_test, row.n_test_positive) == (
        len(train),
        len(y_true),
        y_true.sum(),
    )
    assert row.best_reg > 0
    model = fit(encoder, train, row.best_reg, row.best_l1_ratio)
    counts = Counter(
        zip(y_true, model.probabilities(encode_documents(encoder, held_out)) > 0.5)
    )
    assert (row.tp, row.fp, row.fn, row.tn) == (
        counts[1, 1],
        counts[0, 1],
        counts[1, 0],
        counts[0, 0],
    )
    assert row.auc == approx(compute_model_auc(model, encoder, held_out), abs=0.002)
    assert row.f1 == approx(2 * row.tp / (2 * row.tp + row.fp + row.fn))


def test_saved_classifier_scores_new_reviews(spark, awkward_tables, ridge, encoder):
    feed = {
        d.row["delivery_id"]: d for d in plain.documents(awkward_tables, "review_feed")
    }
    rows = sorted(
        classifiers.train_and_score_new_reviews(spark, awkward_tables).collect()
    )
    assert [row.delivery_id for row in rows] == sorted(feed)
    expected = ridge.probabilities(
        encode_documents(encoder, [feed[row.delivery_id] for row in rows])
    )
    assert [row.probability for row in rows] == approx(expected, abs=1e-3)


def test_strongest_terms_use_most_frequent_stem_per_hash_bucket(
    spark, awkward_tables, ridge, encoder, corpus
):
    text_span = encoder.spans["text"]
    scaled = zip(ridge.features, ridge.coefficients[:, 0] * ridge.stddev)
    effects = {
        feature - text_span.start: effect
        for feature, effect in scaled
        if feature in text_span
    }
    stem_counts = Counter(
        plain_stemmer.stem(token) for d in corpus for token in d.tokens
    )
    rows = sorted(classifiers.strongest_terms(spark, awkward_tables).collect())
    assert len(rows) == 50
    for direction, group in groupby(rows, lambda row: row.direction):
        ranked_effects = sorted(effects.values(), reverse=direction == "positive")
        for rank, row in enumerate(group, start=1):
            assert row.term_rank == rank
            assert [effects[row.slot], ranked_effects[rank - 1]] == approx(
                [row.effect] * 2, abs=1e-4
            )
            bucket_stems = [
                (-n, stem)
                for stem, n in stem_counts.items()
                if plain.slot(stem) == row.slot
            ]
            assert row.stem == min(bucket_stems)[1]


def test_leakage_free_evaluation_fits_encodings_on_train_split(
    spark, awkward_tables, train, held_out
):
    encoder = plain.Encoder(train)
    model = fit(encoder, train)
    rows = sorted(classifiers.evaluate_without_leakage(spark, awkward_tables).collect())
    for row, (split, documents) in zip(
        rows, [("test", held_out), ("train", train)], strict=True
    ):
        assert row[:4] == (
            split,
            len(documents),
            labels(documents).sum(),
            encoder.n_features,
        )
        assert row.auc == approx(
            compute_model_auc(model, encoder, documents), abs=0.002
        )
        predicted = model.probabilities(encode_documents(encoder, documents)) > 0.5
        assert row.accuracy == approx(np.mean(predicted == labels(documents)))


def test_backtest_trains_only_on_prior_years(spark, awkward_tables, corpus):
    rows = sorted(classifiers.backtest_by_year(spark, awkward_tables).collect())
    years = sorted({d.row["review_date"].year for d in corpus})[-3:]
    for row, year in zip(rows, years, strict=True):
        train_docs = [d for d in corpus if d.row["review_date"].year < year]
        test_docs = [d for d in corpus if d.row["review_date"].year == year]
        assert row[:4] == (
            year,
            len(train_docs),
            len(test_docs),
            labels(test_docs).sum(),
        )
        encoder = plain.Encoder(train_docs)
        assert row.auc == approx(
            compute_model_auc(fit(encoder, train_docs), encoder, test_docs), abs=0.002
        )


def test_learning_curve_trains_on_nested_samples(
    spark, awkward_tables, encoder, train, held_out
):
    rows = sorted(classifiers.learning_curve(spark, awkward_tables).collect())
    for row, percent in zip(rows, (10, 25, 50, 100), strict=True):
        sampled = [
            d for d in train if plain.draw("sample", d.row["review_id"]) < percent / 100
        ]
        assert row[:3] == (percent, len(sampled), len(held_out))
        assert row.auc == approx(
            compute_model_auc(fit(encoder, sampled), encoder, held_out), abs=0.002
        )


def test_ablation_drops_one_feature_block_at_a_time(
    spark, awkward_tables, encoder, train, held_out
):
    spans = encoder.spans | {"none": range(0)}
    rows = sorted(classifiers.feature_ablation(spark, awkward_tables).collect())
    for row, block in zip(rows, sorted(spans), strict=True):
        assert row[:2] == (block, encoder.n_features - len(spans[block]))
        model = plain.ReferenceLogisticModel(
            encode_documents(encoder, train, without=spans[block]), labels(train)
        )
        assert row.auc == approx(compute_model_auc(model, encoder, held_out), abs=0.002)


def test_trains_one_model_per_text_preprocessing_method(spark, awkward_tables, corpus):
    def tokenize(document):
        return re.findall("[a-z0-9]+", plain.clean(document.row["review_body"]) or "")

    methods = {
        "stems": lambda d: list(map(plain_stemmer.stem, d.tokens)),
        "content_words": lambda d: d.tokens,
        "all_words": tokenize,
        "word_pairs": lambda d: tokenize(d)
        + list(map(" ".join, pairwise(tokenize(d)))),
    }
    rows = classifiers.compare_text_preprocessing(spark, awkward_tables).collect()
    for row, (method, extract_terms) in zip(rows, methods.items(), strict=True):
        terms = {term for document in corpus for term in extract_terms(document)}
        assert row[:3] == (method, len(terms), len(set(map(plain.slot, terms))))
        documents = list(map(copy, corpus))
        for document in documents:
            document.slots = Counter(map(plain.slot, extract_terms(document)))
        encoder = plain.Encoder(documents)
        model = fit(encoder, [d for d in documents if d.is_training])
        expected = compute_model_auc(
            model, encoder, [d for d in documents if not d.is_training]
        )
        assert row.auc == approx(expected, abs=0.002)


def test_star_rating_probabilities_match_multinomial_reference(
    spark, awkward_tables, encoder, train, held_out
):
    stars = [1, 2, 3, 4, 5]
    train_docs, test_docs = (
        [d for d in split if d.rating in stars] for split in (train, held_out)
    )
    model = plain.ReferenceLogisticModel(
        encode_documents(encoder, train_docs),
        [[d.rating == s for s in stars] for d in train_docs],
    )
    rows = sorted(classifiers.predict_star_rating(spark, awkward_tables).collect())
    assert [row[:2] for row in rows] == [
        (d.row["review_id"], d.rating) for d in test_docs
    ]
    probabilities = np.array([row[3:] for row in rows])
    assert probabilities == approx(
        model.probabilities(encode_documents(encoder, test_docs)), abs=2e-3
    )
    assert [row.predicted_rating for row in rows] == list(
        probabilities.argmax(axis=1) + 1
    )


def test_random_forest_held_out_auc_is_well_above_chance(spark, medium_tables):
    logistic, forest = sorted(
        classifiers.random_forest_classifier(spark, medium_tables).collect()
    )
    assert (logistic.model_name, forest.model_name) == ("logistic", "random_forest")
    assert forest.n_train + forest.n_test == len(plain.usable(medium_tables))
    assert forest[1:4] == (logistic.n_train, logistic.n_test, logistic.n_features)
    assert min(forest.auc, logistic.auc) > 0.8
