"""Expressions for labels, deterministic sampling, correlation and classifier link functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reviews rated above this value are labelled positive.
NEUTRAL_RATING = 3

# Reviews with a probability above this value are predicted positive.
DECISION_THRESHOLD = 0.5


def binary_label(rating: Column, threshold: float = NEUTRAL_RATING) -> Column:
    """Return 1.0 if the rating exceeds the threshold, otherwise 0.0 (including for null)."""
    return F.coalesce(rating > threshold, F.lit(False)).cast("double")


def predicted_label(
    probability: Column, threshold: float = DECISION_THRESHOLD
) -> Column:
    """Return 1.0 for a probability above the threshold and 0.0 for one at or below it."""
    return (probability > threshold).cast("double")


def hash_uniform(key: Column, salt: str) -> Column:
    """Hash the key and salt to a deterministic, uniformly distributed value in [0, 1).

    Unlike a seeded generator, the result is stable across repartitioning and task retries.
    Different salts give independent values. A null key is treated as the empty string.
    """
    digest = F.md5(F.concat_ws("", F.lit(f"{salt}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / 2**32


def pearson_corr(x: Column, y: Column) -> Column:
    """Aggregate two non-null columns to their Pearson correlation, or null if either is constant.

    ``F.corr`` raises an error on a constant column in ANSI mode.
    """
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def sigmoid(margin: Column) -> Column:
    """Convert ``margin`` from log odds to a probability."""
    return 1 / (1 + F.exp(-margin))


def log_loss(margin: Column, label: Column) -> Column:
    """Compute the negative log likelihood of a 0/1 label, in a form that avoids overflow."""
    return (
        F.greatest(margin, F.lit(0.0)) - margin * label + F.log1p(F.exp(-F.abs(margin)))
    )
