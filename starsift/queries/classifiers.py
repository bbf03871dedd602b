"""Queries that train classifiers on the review archive and score reviews with them.

Unless stated otherwise, each query uses L2-regularized logistic regression, fits the encodings on
all usable reviews, and fits the model on the training set.
"""

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs.predict import score_with_saved_model, train_and_save
from starsift.jobs.train import tune_and_test
from starsift.models import experiments, forest, logistic, preprocessing, tuning
from starsift.models.examples import (
    EXAMPLE_COLUMNS,
    FeatureProfile,
    encode_examples,
    stage_examples,
)
from starsift.models.explanation import get_top_text_features
from starsift.models.naive_bayes import NaiveBayes
from starsift.models.stars import predict_stars
from starsift.models.supplied import PretrainedClassifier
from starsift.operators.encoding import stage_documents
from starsift.operators.sampling import split_train_test, with_split
from starsift.operators.term_reports import count_stems
from starsift.operators.terms import with_term_counts
from starsift.plans.parallelism import spread
from starsift.plans.staging import scratch_path
from starsift.queries import inputs
from starsift.queries import sql_parts as sql
from starsift.sources.folders import join_path
from starsift.sources.tables import local_table, read_table, write_table


def _examples(spark: SparkSession, folder: str) -> DataFrame:
    examples, _ = stage_examples(*inputs.load_corpus(spark, folder))
    return examples


def logistic_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Return coefficients for non-constant training features, with the intercept at index -1."""
    train, _ = split_train_test(_examples(spark, folder))
    model = logistic.fit(train)
    if model is None:
        return local_table(spark, [], "feature_index long, coefficient double")
    return model.to_table(spark)


def predict_test_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return the margin, probability and predicted class for each review in the test set."""
    schema = "review_id string, label double, margin double, probability double, prediction double"
    empty_df = local_table(spark, [], schema)
    train, test = split_train_test(_examples(spark, folder))
    model = logistic.fit(train)
    return empty_df if model is None else model.score(test).select(*empty_df.columns)


def grid_search_cv(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean 3-fold ROC AUC for 18 regularization settings, with the best one flagged."""
    train, _ = split_train_test(_examples(spark, folder))
    return tuning.tune(train, refit=False).validation.to_table(spark)


def best_model(spark: SparkSession, folder: str) -> DataFrame:
    """Refit the best cross-validated model on the full training set and return its parameters."""
    train, _ = split_train_test(_examples(spark, folder))
    return tuning.describe_fit(spark, tuning.tune(train).model)


def elastic_net_path(spark: SparkSession, folder: str) -> DataFrame:
    """Return model fit and the number of selected features as regularization decreases."""
    train, _ = split_train_test(_examples(spark, folder))
    return tuning.trace_path(train)


def train_and_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Write the archive's feature table, run the training job on it, and return its metrics."""
    features_path = inputs.write_feature_table(spark, folder)
    return tune_and_test(spark, features_path, scratch_path(spark, "trained"))


def train_and_score_new_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the archive and save the classifier, then load it to score the review feed."""
    stop_words = inputs.stop_words(spark, folder)
    classifier_path = scratch_path(spark, "classifier")
    if (
        train_and_save(
            spread(inputs.reviews(spark, folder)), stop_words, classifier_path
        )
        is None
    ):
        schema = (
            "delivery_id long, review_id string, probability double, prediction double"
        )
        return local_table(spark, [], schema)
    return score_with_saved_model(
        inputs.read_unique_deliveries(spark, folder),
        stop_words,
        join_path(classifier_path, "encodings"),
        join_path(classifier_path, "model"),
        scratch_path(spark, "scores"),
        keep=("delivery_id", "review_id"),
    )


def strongest_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 25 positive and top 25 negative text features by effect, mapped to stems."""
    documents = stage_documents(
        *inputs.load_corpus(spark, folder), *EXAMPLE_COLUMNS, "words_stemmed"
    )
    examples, encodings = encode_examples(documents)
    train, _ = split_train_test(examples)
    profile = FeatureProfile.of(train)
    model = logistic.fit(train, profile=profile)
    if model is None:
        schema = "direction string, term_rank int, slot int, stem string, effect double"
        return local_table(spark, [], schema)
    return get_top_text_features(
        model, profile, encodings.spans["text"], count_stems(documents)
    )


def evaluate_without_leakage(spark: SparkSession, folder: str) -> DataFrame:
    """Return training and test metrics with the encodings also fitted on the training set only."""
    return experiments.evaluate_strictly(*inputs.load_corpus(spark, folder))


def backtest_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest on each of the last three years, training only on earlier years."""
    return experiments.backtest(*inputs.load_corpus(spark, folder))


def learning_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the learning curve from 10% to 100% of the training set."""
    return experiments.compute_learning_curve(_examples(spark, folder))


def feature_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the contribution of each of the five predictors by training without it."""
    return experiments.run_feature_ablation(
        *stage_examples(*inputs.load_corpus(spark, folder))
    )


def compare_text_preprocessing(spark: SparkSession, folder: str) -> DataFrame:
    """Compare test ROC AUC using stems, content words, all words, and unigrams plus bigrams."""
    return preprocessing.compare_methods(*inputs.load_corpus(spark, folder))


def predict_star_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Predict 1-5 star probabilities for each test review with a multinomial classifier."""
    return predict_stars(_examples(spark, folder))


def random_forest_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the test metrics of a random forest and logistic regression."""
    return forest.compare_with_logistic(_examples(spark, folder))


def naive_bayes_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Fit naive Bayes on hashed term counts and return the log odds for each test review."""
    usable_reviews, stop_words = inputs.load_corpus(spark, folder)
    train, test = split_train_test(
        with_term_counts(with_split(usable_reviews), stop_words)
    )
    scored = NaiveBayes.fit(train).score(test)
    return scored.select("review_id", "label", "log_odds", "prediction")


NAIVE_BAYES_CLASSIFIER_SQL = f"""{sql.WITH_TERM_WEIGHTS},
sides AS (
    SELECT doc, review_id, rating > 3 AS positive, {sql.draw("split42")} < 0.7 AS train
    FROM usable),
seen AS (
    SELECT slot, sum(CASE WHEN positive THEN term_count ELSE 0 END) AS pro,
        sum(CASE WHEN positive THEN 0 ELSE term_count END) AS con
    FROM sides JOIN term_counts USING (doc) WHERE train GROUP BY slot),
evidence AS (
    SELECT doc, sum(term_count * (
        ln((coalesce(pro, 0) + 1) / (SELECT coalesce(sum(pro), 0) + 262144 FROM seen))
        - ln((coalesce(con, 0) + 1) / (SELECT coalesce(sum(con), 0) + 262144 FROM seen)))) AS total
    FROM term_counts LEFT JOIN seen USING (slot) GROUP BY doc),
prior AS (
    SELECT ln((count(*) FILTER (positive) + 1) / (count(*) FILTER (NOT positive) + 1))
    FROM sides WHERE train)
SELECT *, CAST(log_odds > 0 AS DOUBLE) AS prediction FROM (
    SELECT review_id, CAST(positive AS DOUBLE) AS label,
        (FROM prior) + coalesce(total, 0) AS log_odds
    FROM sides LEFT JOIN evidence USING (doc) WHERE NOT train)"""


def score_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Score the archive with the pretrained ``model_weights``, then write and return the scores."""
    classifier = PretrainedClassifier(read_table(spark, folder, "model_weights"))
    scored = classifier.score(spread(inputs.reviews(spark, folder)), "review_id")
    return write_table(scored, scratch_path(spark, "scores"))


SCORE_REVIEWS_SQL = sql.score_with_model_weights("reviews", "review_id")
