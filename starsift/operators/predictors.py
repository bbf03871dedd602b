"""Statistics relating candidate predictors to the rating and to each other."""

from collections.abc import Mapping, Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.statistics import pearson_corr
from starsift.operators.quantiles import QUARTILES, summarize_with_exact_quantiles
from starsift.plans.projection import computed_once

# The numeric columns of a cleaned review, keyed by the short names used in result columns.
MEASURES = {"rating": "star_rating", "votes": "helpful_votes", "words": "word_count"}

CATEGORICAL_PREDICTORS = ("product_category", "verified_purchase", "vine")


def _drop_incomplete_rows(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Drop rows missing any of ``columns``, evaluating each only once as it may be expensive."""
    projected_df = df.select(*keep, computed_once(F.struct(*columns)).alias("values"))
    return projected_df.select(*keep, "values.*").dropna(subset=list(columns))


def compute_correlation_matrix(
    df: DataFrame, columns: Sequence[str] = tuple(MEASURES.values())
) -> DataFrame:
    """Compute the long-form Pearson correlation matrix, ignoring rows with missing values."""

    def correlate(a: str, b: str) -> Column:
        if a == b:
            return F.when(F.min(a) < F.max(a), 1.0)
        return pearson_corr(F.col(min(a, b)), F.col(max(a, b)))

    cells = [
        F.struct(
            F.lit(a).alias("column_a"),
            F.lit(b).alias("column_b"),
            F.count("*").alias("n_rows"),
            correlate(a, b).alias("r"),
        )
        for a, b in product(columns, repeat=2)
    ]
    matrix = _drop_incomplete_rows(df, columns).agg(F.array(*cells).alias("cells"))
    return matrix.select(F.inline("cells"))


def correlate_by_group(
    df: DataFrame, group_columns: Sequence[str], measures: Mapping[str, str] = MEASURES
) -> DataFrame:
    """Compute Pearson ``r_<a>_<b>`` per group and measure pair, over rows with all measures."""
    coefficients = [
        pearson_corr(F.col(measures[a]), F.col(measures[b])).alias(f"r_{a}_{b}")
        for a, b in combinations(measures, 2)
    ]
    complete_df = _drop_incomplete_rows(df, list(measures.values()), keep=group_columns)
    return complete_df.groupBy(*group_columns).agg(
        F.count("*").alias("n_rows"), *coefficients
    )


def summarize_label_balance(
    labelled_df: DataFrame, predictors: Sequence[str] = CATEGORICAL_PREDICTORS
) -> DataFrame:
    """Compute the positive share and mean rating per predictor value, plus an 'all' total row."""
    subtotals = labelled_df.groupBy(*predictors).agg(
        F.count("*").alias("n"),
        F.count_if(F.col("label") == 1).alias("positive"),
        F.sum("star_rating").alias("stars"),
    )
    aggregates = [
        F.zeroifnull(F.sum("n")).alias("n_reviews"),
        F.zeroifnull(F.sum("positive")).alias("n_positive"),
        (F.sum("positive") / F.sum("n")).alias("positive_share"),
        (F.sum("stars") / F.sum("n")).alias("mean_rating"),
    ]
    by_value_df = (
        subtotals.unpivot(
            ["n", "positive", "stars"], list(predictors), "predictor", "value"
        )
        .groupBy("predictor", "value")
        .agg(*aggregates)
    )
    overall_df = subtotals.agg(F.lit("all").alias("predictor"), *aggregates)
    return by_value_df.unionByName(overall_df, allowMissingColumns=True)


def summarize_by_rating(
    labelled_df: DataFrame, measures: Sequence[str] = ("word_count", "helpful_votes")
) -> DataFrame:
    """Summarize each measure by rating, with exact quartiles and p99 to show long tails."""
    unpivoted_df = labelled_df.unpivot(
        "star_rating", list(measures), "measure", "value"
    )
    return summarize_with_exact_quantiles(
        unpivoted_df, ["star_rating", "measure"], "value", (*QUARTILES, 99)
    )
