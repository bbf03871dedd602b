"""Train and save a classifier, and score new reviews with the saved model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starsift.models import logistic
from starsift.models.examples import stage_examples
from starsift.models.linear import LinearModel
from starsift.operators.cleaning import get_scorable_reviews, usable
from starsift.operators.encoding import Encodings
from starsift.operators.sampling import split_train_test
from starsift.operators.terms import with_term_counts
from starsift.sources.folders import join_path, require_path_absent
from starsift.sources.tables import read_parquet, write_table


def train_and_save(
    reviews: DataFrame,
    stop_words: DataFrame,
    output: str,
    penalty: logistic.Penalty = logistic.RIDGE,
) -> LinearModel | None:
    """Train a model, write ``encodings`` and ``model`` to a new directory, and return the model.

    If either class is missing from the training set, writes nothing and returns None.
    """
    spark = reviews.sparkSession
    require_path_absent(spark, output)
    examples, encodings = stage_examples(usable(reviews), stop_words)
    train, _ = split_train_test(examples)
    model = logistic.fit(train, penalty)
    if model is not None:
        encodings.save(join_path(output, "encodings"))
        write_table(model.to_table(spark), join_path(output, "model"))
    return model


def prepare_scoring_documents(
    reviews: DataFrame, stop_words: DataFrame, encodings: Encodings
) -> DataFrame:
    """Filter to reviews with a body and add the term counts that the fitted encodings require."""
    return with_term_counts(
        get_scorable_reviews(reviews), stop_words, encodings.n_slots
    )


def score_with_saved_model(
    reviews: DataFrame,
    stop_words: DataFrame,
    encodings_path: str,
    model_path: str,
    output: str,
    keep: Sequence[str] = ("review_id",),
) -> DataFrame:
    """Score reviews that have a body, write the results to a new table and return it.

    The output contains the ``keep`` columns, ``probability`` and ``prediction``. The stop words
    must match those used in training.
    """
    spark = reviews.sparkSession
    encodings = Encodings.load(spark, encodings_path)
    model = LinearModel.from_table(read_parquet(spark, model_path))
    scored = model.score(
        encodings.transform(prepare_scoring_documents(reviews, stop_words, encodings))
    )
    return write_table(scored.select(*keep, "probability", "prediction"), output)
