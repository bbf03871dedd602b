"""Multiclass prediction of the star rating, rather than the binary label."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.models.linear import margins
from starsift.models.logistic import RIDGE, Penalty, fit_multinomial
from starsift.operators.sampling import split_train_test
from starsift.schema import STARS
from starsift.sources.tables import local_table


def predict_stars(examples: DataFrame, penalty: Penalty = RIDGE) -> DataFrame:
    """Predict a rating and probabilities ``p1`` to ``p5`` for test reviews with an integer rating.

    A rating absent from the training set has probability 0. The result is empty if the training
    set has fewer than two distinct ratings.
    """
    train, test = split_train_test(examples.filter(F.col("star_rating").isin(*STARS)))
    models = fit_multinomial(train, "star_rating", STARS, penalty)
    if not models:
        probabilities = ", ".join(f"p{stars} double" for stars in STARS)
        schema = (
            f"review_id string, star_rating int, predicted_rating int, {probabilities}"
        )
        return local_table(examples.sparkSession, [], schema)

    # Numerically stable softmax: subtract the largest margin to avoid overflow.
    exp_margins = {
        stars: F.exp(F.col("margins")[i] - F.array_max("margins"))
        for i, stars in enumerate(models)
    }
    total = sum(exp_margins.values())
    probabilities = {
        f"p{stars}": exp_margins.get(stars, F.lit(0.0)) / total for stars in STARS
    }
    predicted_rating = F.array_position(
        F.array(*probabilities), F.greatest(*probabilities)
    )
    return (
        test.withColumn("margins", margins(list(models.values())))
        .withColumns(probabilities)
        .select(
            "review_id",
            F.col("star_rating").cast("int"),
            predicted_rating.cast("int").alias("predicted_rating"),
            *probabilities,
        )
    )
