"""Logistic regression experiments: learning curve, ablation, strict holdout and backtesting."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.models.examples import FeatureProfile
from starsift.models.linear import LinearModel
from starsift.models.logistic import RIDGE, Penalty, fit
from starsift.models.tuning import Trial, measure_areas
from starsift.operators.encoding import Encodings, stage_documents
from starsift.operators.evaluation import label_counts
from starsift.operators.roc import compute_metrics
from starsift.operators.sampling import sample, split_train_test, with_split
from starsift.plans.parallelism import choose_job_concurrency, run_concurrently
from starsift.plans.staging import stage
from starsift.sources.tables import local_table

SAMPLE_PERCENTS = (10, 25, 50, 100)


def compute_learning_curve(
    examples: DataFrame,
    percents: Sequence[int] = SAMPLE_PERCENTS,
    penalty: Penalty = RIDGE,
) -> DataFrame:
    """Compute the test ROC AUC of models trained on nested samples of the training set."""
    spark = examples.sparkSession
    train, test = split_train_test(examples)

    def fit_sample(percent: int) -> tuple[int, LinearModel | None]:
        sampled_df = sample(train, percent / 100)
        profile = FeatureProfile.of(sampled_df)
        return profile.n_rows, fit(sampled_df, penalty, profile)

    fit_jobs = [partial(fit_sample, percent) for percent in percents]
    train_sizes, models = zip(
        *run_concurrently(spark, fit_jobs, choose_job_concurrency(train))
    )
    (aucs,) = measure_areas([Trial(test, dict(zip(percents, models)))])
    n_test = test.count()
    rows = [
        (percent, n_train, n_test, aucs[percent])
        for percent, n_train in zip(percents, train_sizes)
    ]
    return local_table(
        spark, rows, "sample_percent int, n_train long, n_test long, auc double"
    )


def run_feature_ablation(
    examples: DataFrame, encodings: Encodings, penalty: Penalty = RIDGE
) -> DataFrame:
    """Compute the test ROC AUC with each feature group left out, plus a 'none' baseline."""
    spark = examples.sparkSession
    train, test = split_train_test(examples)
    profile = FeatureProfile.of(train)
    spans = {"none": range(0), **encodings.spans}
    fit_jobs = [
        partial(fit, train, penalty, profile.without(span)) for span in spans.values()
    ]
    models = run_concurrently(spark, fit_jobs, choose_job_concurrency(train))
    (aucs,) = measure_areas([Trial(test, dict(zip(spans, models)))])
    rows = [
        (name, encodings.n_features - len(span), aucs[name])
        for name, span in spans.items()
    ]
    return local_table(spark, rows, "left_out string, n_features long, auc double")


def _fit_encodings_and_model(
    documents: DataFrame, is_training: Column, penalty: Penalty
) -> tuple[DataFrame, Encodings, LinearModel | None]:
    """Fit the encodings and the model on the training documents only, and encode all documents."""
    encodings = Encodings.fit(documents.filter(is_training))
    split = F.when(is_training, "train").otherwise("test").alias("split")
    examples = stage(encodings.transform(documents).select(split, "label", "features"))
    train, _ = split_train_test(examples)
    return examples, encodings, fit(train, penalty)


def evaluate_strictly(
    reviews: DataFrame, stop_words: DataFrame, penalty: Penalty = RIDGE
) -> DataFrame:
    """Compute train and test metrics, fitting encodings on training rows only to avoid leakage."""
    documents = stage_documents(with_split(reviews), stop_words, "split", "label")
    examples, encodings, model = _fit_encodings_and_model(
        documents, F.col("split") == "train", penalty
    )
    schema = "split string, n_rows long, n_positive long, n_features long, auc double, accuracy double"
    empty_df = local_table(reviews.sparkSession, [], schema)
    if model is None:
        return empty_df
    metrics = compute_metrics(model.score(examples), ["split"])
    n_features = F.lit(encodings.n_features).cast("long")
    return metrics.withColumn("n_features", n_features).select(*empty_df.columns)


def backtest(
    reviews: DataFrame,
    stop_words: DataFrame,
    n_years: int = 3,
    penalty: Penalty = RIDGE,
) -> DataFrame:
    """Compute the ROC AUC for each of the latest ``n_years``, training on all earlier years."""
    spark = reviews.sparkSession
    reviews_with_year = reviews.withColumn("year", F.year("review_date"))
    documents = stage_documents(reviews_with_year, stop_words, "year", "label")
    yearly_counts = sorted(documents.groupBy("year").agg(*label_counts()).collect())
    rows_per_year = {row.year: row.positive + row.negative for row in yearly_counts}
    test_years = yearly_counts[-n_years:]

    def fit_on_prior_years(year: int) -> Trial:
        as_of_df = documents.filter(F.col("year") <= year)
        examples, _, model = _fit_encodings_and_model(
            as_of_df, F.col("year") < year, penalty
        )
        _, test = split_train_test(examples)
        return Trial(test, {year: model})

    fit_jobs = [partial(fit_on_prior_years, row.year) for row in test_years]
    aucs = measure_areas(
        run_concurrently(spark, fit_jobs, choose_job_concurrency(documents))
    )
    rows = [
        (
            year,
            sum(n for y, n in rows_per_year.items() if y < year),
            rows_per_year[year],
            n_positive,
            auc[year],
        )
        for (year, n_positive, _), auc in zip(test_years, aucs)
    ]
    schema = (
        "test_year int, n_train long, n_test long, n_test_positive long, auc double"
    )
    return local_table(spark, rows, schema)
