"""Sampling, train/test splits and cross-validation folds.

With a key, rows are assigned by a hash of that key. The result is deterministic across clusters and
task retries, and duplicates of a review get the same assignment. ``key=None`` uses Spark's random
number generator, whose output also depends on the partitioning.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.statistics import hash_uniform

SAMPLE_FRACTION = 0.25
TRAIN_FRACTION = 0.7
N_FOLDS = 3
SEED = 42


def sample(
    df: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    *,
    key: str | None = "review_id",
    seed: int | None = None,
) -> DataFrame:
    """Sample approximately ``fraction`` of the rows without replacement.

    For a given key column and seed, a smaller sample is a subset of any larger one.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must lie between 0 and 1, not {fraction}")
    if fraction == 1:
        return df
    if key is None:
        return df.sample(fraction=float(fraction), seed=seed)
    salt = "sample" if seed is None else f"sample{seed}"
    return df.filter(hash_uniform(F.col(key), salt) < fraction)


def with_split(
    df: DataFrame,
    train_fraction: float = TRAIN_FRACTION,
    n_folds: int = N_FOLDS,
    *,
    key: str | None = "review_id",
    seed: int = SEED,
) -> DataFrame:
    """Add ``split`` ('train' or 'test') and, for training rows, a cross-validation ``fold``."""
    if key is None:
        split_rand = F.rand(seed)
        fold_rand = F.rand(seed + 2**32)
    else:
        split_rand = hash_uniform(F.col(key), f"split{seed}")
        fold_rand = hash_uniform(F.col(key), f"fold{seed}")
    split = F.when(split_rand < train_fraction, "train").otherwise("test")
    fold = F.when(F.col("split") == "train", F.floor(fold_rand * n_folds).cast("int"))
    return df.withColumn("split", split).withColumn("fold", fold)


def split_train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the train and test DataFrames according to the ``split`` column."""
    return df.filter(F.col("split") == "train"), df.filter(F.col("split") == "test")
